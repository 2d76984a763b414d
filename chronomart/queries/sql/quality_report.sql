WITH histories AS (
-- include: shared/both_histories
), duplicates AS (
-- include: check_duplicate_keys
), breaks AS (
-- include: check_continuity
)
SELECT name AS history_name, TIMESTAMPTZ '2025-01-31 23:00:00' AS log_dttm,
       (SELECT count(*) FROM histories h WHERE h.history_name = name AND order_id IS NULL)
         AS null_keys,
       (SELECT count(*) FROM duplicates d WHERE d.history_name = name) AS duplicate_keys,
       (SELECT count(*) FROM breaks b WHERE b.history_name = name) AS continuity_errors
FROM (VALUES ('status_hist'), ('assignment_hist')) names(name)
