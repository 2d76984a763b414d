WITH records AS (
-- include: shared/csv_fields
)
SELECT file_name, record_no, feed,
       try_cast(field[1] AS BIGINT) AS order_id, try_cast(field[2] AS BIGINT) AS value_id,
       try_cast(field[3] AS TIMESTAMPTZ) AS create_dttm, field[4] AS operation_type,
       try_cast(field[5] AS TIMESTAMPTZ) AS update_dttm,
       'oltp_cdc_src_system' AS src_name, TIMESTAMPTZ '2025-04-30 23:00:00' AS load_dttm
FROM records
WHERE feed IN ('status_log', 'assignment_log')
QUALIFY count(problem) OVER (PARTITION BY file_name) = 0
