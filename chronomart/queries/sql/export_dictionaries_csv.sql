WITH texts AS (
  SELECT 'employee_dict' AS feed,
         [employee_id::VARCHAR, employee_name, left(sex_flg::VARCHAR, 1), age_num::VARCHAR] AS field
  FROM employee_snapshots
  WHERE snapshot_dttm = (SELECT max(snapshot_dttm) FROM employee_snapshots)
  UNION ALL
  SELECT 'status_dict',
         [status_id::VARCHAR, status_name, translate(next_status_list::VARCHAR, '[] ', '{}')]
  FROM status_dict_hist WHERE valid_to_dttm = '2999-12-31 11:00:00'
)
SELECT feed,
       array_to_string([CASE WHEN x = '' OR regexp_matches(x, '[,"\r\n]')
                             THEN '"' || replace(x, '"', '""') || '"' ELSE coalesce(x, '') END
                        FOR x IN field], ',') AS record_text
FROM texts
