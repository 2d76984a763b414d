SELECT s.order_id, s.status_id, a.employee_id, s.deleted_flg,
       greatest(s.valid_from_dttm, a.valid_from_dttm) AS valid_from_dttm,
       strftime(least(s.valid_to_dttm, a.valid_to_dttm), '%Y-%m-%d %H:%M:%S') AS valid_to_dttm
FROM status_hist s
LEFT JOIN assignment_hist a
  ON a.order_id = CASE WHEN s.valid_from_dttm <= s.valid_to_dttm THEN s.order_id END
 AND a.valid_from_dttm <= a.valid_to_dttm
 AND a.valid_from_dttm <= s.valid_to_dttm AND s.valid_from_dttm <= a.valid_to_dttm
