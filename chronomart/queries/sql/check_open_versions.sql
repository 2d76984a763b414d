SELECT history_name, order_id,
       count(*) FILTER (valid_to_dttm = '2999-12-31 11:00:00') AS open_versions,
       count(*) AS version_count, max(valid_from_dttm) AS last_start
FROM (
-- include: shared/both_histories
) WHERE order_id IS NOT NULL
GROUP BY ALL HAVING open_versions <> 1
