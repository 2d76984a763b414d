WITH histories AS (
-- include: shared/both_histories
), entries AS (
  SELECT 'status_hist' AS used_by, status_id AS id, valid_from_dttm AS lo, valid_to_dttm AS hi
  FROM status_dict_hist
  UNION ALL
  SELECT 'assignment_hist', employee_id, valid_from_dttm, valid_to_dttm FROM employee_hist
)
SELECT history_name, value_id,
       if(EXISTS (FROM entries WHERE used_by = history_name AND id = value_id),
          'not_valid_then', 'unknown') AS problem,
       count(*) AS version_count,
       min(valid_from_dttm) AS first_dttm, max(valid_from_dttm) AS last_dttm
FROM histories
WHERE value_id IS NOT NULL AND valid_from_dttm IS NOT NULL
  AND NOT EXISTS (FROM entries WHERE used_by = history_name AND id = value_id
                                 AND valid_from_dttm BETWEEN lo AND hi)
GROUP BY history_name, value_id
