SELECT 'status_hist' AS history_name, order_id, status_id AS value_id,
       valid_from_dttm, valid_to_dttm, deleted_flg, deleted_dttm, src_name
FROM status_hist
UNION ALL
SELECT 'assignment_hist', order_id, employee_id,
       valid_from_dttm, valid_to_dttm, deleted_flg, deleted_dttm, src_name
FROM assignment_hist
