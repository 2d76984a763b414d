SELECT 'status_log' AS feed, 'status_hist' AS history_name, order_id, status_id AS value_id,
       create_dttm, operation_type, updated_dttm
FROM status_log
UNION ALL
SELECT 'assignment_log', 'assignment_hist', order_id, employee_id,
       create_dttm, operation_type, updated_dttm
FROM assignment_log
