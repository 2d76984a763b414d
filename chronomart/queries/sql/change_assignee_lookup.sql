WITH changes AS (
  SELECT order_id, updated_dttm AS t, operation_type = 'D' AS deleted, employee_id
  FROM assignment_log
  UNION ALL
  SELECT order_id, valid_from_dttm, deleted_flg, employee_id FROM assignment_hist
), winners AS (
  FROM changes WHERE t IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, t ORDER BY deleted DESC, employee_id DESC) = 1
)
SELECT e.order_id, status_id, operation_type, updated_dttm,
       CASE WHEN NOT deleted THEN employee_id END AS employee_id, t AS assigned_dttm
FROM (SELECT DISTINCT * FROM status_log WHERE order_id IS NOT NULL AND updated_dttm IS NOT NULL) e
ASOF LEFT JOIN winners w ON e.order_id = w.order_id AND e.updated_dttm >= w.t
