SELECT employee_id, employee_name, sex_flg, age_num,
       sha256(array_to_string(
         [coalesce(strlen(x) || ':' || x, 'N')
          FOR x IN [employee_id::VARCHAR, employee_name, sex_flg::VARCHAR]], '')) AS hash,
       'oltp_src_system' AS src_name, snapshot_dttm AS load_dttm
FROM employee_snapshots
WHERE snapshot_dttm = (SELECT max(snapshot_dttm) FROM employee_snapshots)
