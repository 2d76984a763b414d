WITH keys AS (
  SELECT 'status_log.order_id' AS key_name, order_id AS key_value FROM status_log
  UNION ALL SELECT 'assignment_log.order_id', order_id FROM assignment_log
  UNION ALL SELECT 'assignment_log.employee_id', employee_id FROM assignment_log
)
SELECT key_name, key_value, count(*) AS estimated_rows,
       (sum(count(*)) OVER (PARTITION BY key_name))::BIGINT AS total_rows
FROM keys WHERE key_value IS NOT NULL
GROUP BY key_name, key_value
QUALIFY estimated_rows * 100 >= total_rows
