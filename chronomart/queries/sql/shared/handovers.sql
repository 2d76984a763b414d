SELECT order_id, lag(employee_id) OVER w AS from_employee_id, employee_id AS to_employee_id,
       valid_from_dttm AS handed_dttm
FROM assignment_hist
WHERE order_id IS NOT NULL AND valid_from_dttm IS NOT NULL
WINDOW w AS (PARTITION BY order_id
             ORDER BY valid_from_dttm, valid_to_dttm, employee_id, deleted_flg)
QUALIFY NOT deleted_flg AND NOT lag(deleted_flg) OVER w AND from_employee_id <> to_employee_id
