FROM status_hist s
LEFT JOIN status_dict_hist d
  ON d.status_id = CASE WHEN s.valid_from_dttm <= s.valid_to_dttm THEN s.status_id END
 AND d.valid_from_dttm <= d.valid_to_dttm
 AND (d.valid_from_dttm = s.valid_from_dttm
      OR (d.valid_from_dttm < s.valid_to_dttm AND s.valid_from_dttm < d.valid_to_dttm))
LEFT JOIN assignment_hist a
  ON a.order_id = CASE WHEN s.valid_from_dttm <= s.valid_to_dttm THEN s.order_id END
 AND a.valid_from_dttm <= a.valid_to_dttm
 AND (a.valid_from_dttm = s.valid_from_dttm
      OR (a.valid_from_dttm < s.valid_to_dttm AND s.valid_from_dttm < a.valid_to_dttm))
