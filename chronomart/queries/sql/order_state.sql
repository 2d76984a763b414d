SELECT * EXCLUDE (status_id, employee_id)
         REPLACE (strftime(valid_to_dttm, '%Y-%m-%d %H:%M:%S') AS valid_to_dttm)
FROM (
-- include: shared/timeline_rows
) t WHERE TIMESTAMPTZ '2025-01-31 23:00:00' BETWEEN t.valid_from_dttm AND t.valid_to_dttm
