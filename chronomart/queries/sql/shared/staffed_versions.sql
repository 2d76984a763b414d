SELECT s.order_id, s.status_id, s.deleted_flg, s.deleted_dttm,
       s.valid_from_dttm AS s_from, s.valid_to_dttm AS s_to,
       d.status_name, d.valid_from_dttm AS d_from, d.valid_to_dttm AS d_to,
       a.employee_id, a.valid_from_dttm AS a_from,
       e.employee_id AS known_id, e.valid_from_dttm AS e_from, e.employee_name, e.sex_flg, e.age_num
-- include: shared/from_assigned_versions
LEFT JOIN employee_hist e
  ON e.employee_id = a.employee_id AND e.valid_from_dttm <= e.valid_to_dttm
 AND (e.valid_from_dttm = a.valid_from_dttm
      OR (e.valid_from_dttm < a.valid_to_dttm AND a.valid_from_dttm < e.valid_to_dttm))
