SELECT s.order_id, d.status_name, e.employee_name, e.sex_flg, e.age_num,
       greatest(s.valid_from_dttm, a.valid_from_dttm) AS valid_from_dttm,
       strftime(least(s.valid_to_dttm, a.valid_to_dttm), '%Y-%m-%d %H:%M:%S') AS valid_to_dttm,
       s.deleted_flg, s.deleted_dttm
FROM (SELECT TIMESTAMPTZ '2025-01-31 23:00:00' AS t)
JOIN status_hist s ON t BETWEEN s.valid_from_dttm AND s.valid_to_dttm
JOIN assignment_hist a
  ON a.order_id = s.order_id AND t BETWEEN a.valid_from_dttm AND a.valid_to_dttm
JOIN status_dict_hist d
  ON d.status_id = s.status_id AND t BETWEEN d.valid_from_dttm AND d.valid_to_dttm
JOIN employee_hist e
  ON e.employee_id = a.employee_id AND t BETWEEN e.valid_from_dttm AND e.valid_to_dttm
