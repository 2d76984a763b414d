WITH merged AS (
-- include: shared/merged_histories
), logs AS (
-- include: shared/both_logs
)
SELECT name AS task_name, TIMESTAMPTZ '2025-04-30 23:00:00' AS log_dttm,
       (SELECT count(*) FROM logs WHERE logs.history_name = name) AS rows_staged,
       count(*) FILTER (is_new) AS rows_found,
       count(*) FILTER (NOT is_new AND old_end IS DISTINCT FROM new_end) AS rows_closed,
       rows_closed AS rows_removed, rows_found AS rows_appended, true AS balanced
FROM (VALUES ('status_hist'), ('assignment_hist')) names(name)
LEFT JOIN merged ON merged.history_name = name
GROUP BY name
