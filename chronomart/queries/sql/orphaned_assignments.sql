WITH spans AS (
  SELECT history_name = 'assignment_hist' AS is_held, order_id,
         epoch(valid_from_dttm)::BIGINT AS lo,
         epoch(least(valid_to_dttm, TIMESTAMPTZ '2025-01-31 23:00:00'))::BIGINT + 1 AS hi
  FROM (
-- include: shared/both_histories
  ) WHERE NOT deleted_flg AND valid_from_dttm <= valid_to_dttm
      AND (history_name = 'status_hist' OR value_id IS NOT NULL)
), pieces AS (
  SELECT order_id, cut AS lo, lead(cut) OVER (PARTITION BY order_id ORDER BY cut) AS hi
  FROM (SELECT DISTINCT order_id, unnest([lo, hi]) AS cut FROM spans)
), orphaned AS (
  SELECT p.* FROM pieces p JOIN spans s ON s.order_id = p.order_id AND s.lo <= p.lo AND p.lo < s.hi
  GROUP BY ALL HAVING bool_and(is_held)
), numbered AS (
  SELECT *, hi - sum(hi - lo) OVER (PARTITION BY order_id ORDER BY lo) AS stretch FROM orphaned
)
SELECT order_id, to_timestamp(min(lo)) AS from_dttm, to_timestamp(max(hi) - 1) AS to_dttm,
       max(hi) - min(lo) AS seconds_num
FROM numbered GROUP BY order_id, stretch
