SELECT s.order_id, s.status_id, d.status_name, a.employee_id, e.employee_name, e.sex_flg, e.age_num,
       greatest(s.valid_from_dttm, a.valid_from_dttm) AS valid_from_dttm,
       least(s.valid_to_dttm, a.valid_to_dttm) AS valid_to_dttm,
       s.deleted_flg, s.deleted_dttm
-- include: shared/from_assigned_versions
LEFT JOIN employee_hist e
  ON e.employee_id = a.employee_id AND e.valid_from_dttm <= e.valid_to_dttm
 AND (e.valid_from_dttm = s.valid_from_dttm
      OR (e.valid_from_dttm < s.valid_to_dttm AND s.valid_from_dttm < e.valid_to_dttm))
