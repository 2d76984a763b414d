WITH merged AS (
-- include: shared/merged_histories
), logs AS (
-- include: shared/both_logs
), starts AS (
  SELECT history_name, order_id, valid_from_dttm, count(*) AS n, count(*) FILTER (is_new) AS added
  FROM merged GROUP BY ALL
), snapshot AS (
  SELECT NOT EXISTS (
           FROM employee_hist h
           WHERE h.employee_id = s.employee_id AND h.valid_to_dttm = '2999-12-31 11:00:00'
             AND h.employee_name IS NOT DISTINCT FROM s.employee_name
             AND h.sex_flg IS NOT DISTINCT FROM s.sex_flg) AS is_new
  FROM employee_snapshots s
  WHERE snapshot_dttm = (SELECT max(snapshot_dttm) FROM employee_snapshots)
)
SELECT name AS history_name,
       (SELECT count(*) FROM logs WHERE logs.history_name = name) AS staged_rows,
       coalesce(sum(added), 0)::BIGINT AS appended_rows,
       coalesce(sum(n), 0)::BIGINT AS history_rows,
       coalesce(sum(n) FILTER (order_id IS NULL), 0)::BIGINT AS null_keys,
       count(*) FILTER (n > 1) AS duplicate_keys
FROM (VALUES ('status_hist'), ('assignment_hist')) names(name)
LEFT JOIN starts ON starts.history_name = name
GROUP BY name
UNION ALL
SELECT 'employee_hist', count(*), count(*) FILTER (is_new),
       count(*) FILTER (is_new) + (SELECT count(*) FROM employee_hist), NULL, NULL
FROM snapshot
