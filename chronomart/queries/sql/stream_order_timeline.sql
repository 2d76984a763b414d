WITH events AS (
  FROM (
-- include: shared/both_logs
  ) WHERE order_id IS NOT NULL AND updated_dttm IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY feed, order_id, updated_dttm
                             ORDER BY strpos('IUD', operation_type) DESC, value_id DESC) = 1
)
SELECT p.order_id, t AS valid_from_dttm,
       coalesce(strftime(lead(t) OVER (PARTITION BY p.order_id ORDER BY t) - INTERVAL 1 SECOND,
                         '%Y-%m-%d %H:%M:%S'), '2999-12-31 11:00:00') AS valid_to_dttm,
       s.value_id AS status_id, if(a.operation_type = 'D', NULL, a.value_id) AS employee_id,
       s.operation_type = 'D' AS deleted_flg
FROM (SELECT DISTINCT order_id, updated_dttm AS t FROM events) p
ASOF JOIN (FROM events WHERE feed = 'status_log') s
  ON p.order_id = s.order_id AND t >= s.updated_dttm
ASOF LEFT JOIN (FROM events WHERE feed = 'assignment_log') a
  ON p.order_id = a.order_id AND t >= a.updated_dttm
