WITH alone AS (
  SELECT DISTINCT order_id, lo, hi
  FROM (
-- include: shared/held_pieces
  ) WHERE employee_id IS NULL
), numbered AS (
  SELECT *, hi - sum(hi - lo) OVER (PARTITION BY order_id ORDER BY lo) AS stretch FROM alone
)
SELECT order_id, to_timestamp(min(lo)) AS from_dttm, to_timestamp(max(hi) - 1) AS to_dttm,
       max(hi) - min(lo) AS seconds_num
FROM numbered GROUP BY order_id, stretch
