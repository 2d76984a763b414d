SELECT t AS as_of_dttm, s.order_id, s.status_id, d.status_name, a.employee_id, e.employee_name,
       s.deleted_flg
FROM generate_series(TIMESTAMPTZ '2024-12-01 23:59:59', TIMESTAMPTZ '2025-01-26 23:59:59',
                     INTERVAL 7 DAY) sundays(t)
JOIN status_hist s ON t BETWEEN s.valid_from_dttm AND s.valid_to_dttm
LEFT JOIN status_dict_hist d
  ON d.status_id = s.status_id AND t BETWEEN d.valid_from_dttm AND d.valid_to_dttm
LEFT JOIN assignment_hist a
  ON a.order_id = s.order_id AND t BETWEEN a.valid_from_dttm AND a.valid_to_dttm
LEFT JOIN employee_hist e
  ON e.employee_id = a.employee_id AND t BETWEEN e.valid_from_dttm AND e.valid_to_dttm
