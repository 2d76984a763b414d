-- Each order's time, cut wherever a version begins or is over, with who held it in which status.
WITH spans AS (
  SELECT history_name, order_id, value_id, epoch(valid_from_dttm)::BIGINT AS lo,
         epoch(least(valid_to_dttm, TIMESTAMPTZ '2025-01-31 23:00:00'))::BIGINT + 1 AS hi
  FROM (
-- include: shared/both_histories
  ) WHERE NOT deleted_flg AND order_id IS NOT NULL AND valid_from_dttm <= valid_to_dttm
), pieces AS (
  SELECT order_id, cut AS lo, lead(cut) OVER (PARTITION BY order_id ORDER BY cut) AS hi
  FROM (SELECT DISTINCT order_id, unnest([lo, hi]) AS cut FROM spans)
)
SELECT DISTINCT p.*, s.value_id AS status_id, a.value_id AS employee_id
FROM pieces p
JOIN (FROM spans WHERE history_name = 'status_hist') s
  ON s.order_id = p.order_id AND s.lo <= p.lo AND p.lo < s.hi
LEFT JOIN (FROM spans WHERE history_name = 'assignment_hist' AND value_id IS NOT NULL) a
  ON a.order_id = p.order_id AND a.lo <= p.lo AND p.lo < a.hi
