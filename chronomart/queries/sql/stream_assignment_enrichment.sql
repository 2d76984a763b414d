SELECT order_id, l.employee_id, operation_type, updated_dttm, employee_name, sex_flg, age_num,
       e.employee_id IS NOT NULL AS is_known
FROM (SELECT *, row_number() OVER () AS n FROM assignment_log) l
LEFT JOIN employee_hist e
  ON e.employee_id = l.employee_id AND updated_dttm BETWEEN valid_from_dttm AND valid_to_dttm
QUALIFY row_number() OVER (PARTITION BY n ORDER BY valid_from_dttm DESC) = 1
