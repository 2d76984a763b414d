WITH lined_up AS (
  SELECT order_id, status_id, operation_type, updated_dttm,
         lag(operation_type) OVER (
           PARTITION BY order_id
           ORDER BY updated_dttm, strpos('IUD', operation_type), status_id NULLS FIRST)
           AS previous_operation
  FROM (SELECT DISTINCT * FROM status_log WHERE order_id IS NOT NULL AND updated_dttm IS NOT NULL)
), judged AS (
  SELECT *,
         CASE WHEN operation_type = 'I' THEN if(previous_operation <> 'D', 'insert_on_live', NULL)
              WHEN previous_operation = 'D' THEN 'change_after_delete'
              WHEN previous_operation IS NULL
               AND NOT EXISTS (FROM status_hist h WHERE h.order_id = e.order_id) THEN 'no_insert'
         END AS problem
  FROM lined_up e
)
FROM judged WHERE problem IS NOT NULL
