WITH records AS (
-- include: shared/csv_fields
)
SELECT file_name, record_no, feed, try_cast(field[1] AS BIGINT) AS entry_id, field[2] AS entry_name,
       CASE WHEN feed = 'employee_dict' THEN field[3] = 't' END AS sex_flg,
       try_cast(field[4] AS INT) AS age_num,
       CASE WHEN feed = 'status_dict' THEN [try_cast(x AS BIGINT) FOR x IN items]
       END AS next_status_list,
       'oltp_src_system' AS src_name, TIMESTAMPTZ '2025-04-30 23:00:00' AS load_dttm
FROM records
WHERE feed IN ('employee_dict', 'status_dict')
QUALIFY count(problem) OVER (PARTITION BY file_name) = 0
