WITH starts AS (
  SELECT order_id, status_id, deleted_flg, valid_from_dttm AS lo, max(valid_to_dttm) AS hi,
         count(*) AS n
  FROM status_hist WHERE order_id IS NOT NULL AND valid_from_dttm <= valid_to_dttm
  GROUP BY ALL
), marked AS (
  SELECT *, lo - INTERVAL 1 SECOND > max(hi) OVER (
              PARTITION BY order_id, status_id, deleted_flg ORDER BY lo
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after_gap
  FROM starts
), numbered AS (
  SELECT *, count(*) FILTER (after_gap) OVER (
              PARTITION BY order_id, status_id, deleted_flg ORDER BY lo) AS stretch
  FROM marked
)
SELECT order_id, status_id, deleted_flg, min(lo) AS valid_from_dttm,
       strftime(max(hi), '%Y-%m-%d %H:%M:%S') AS valid_to_dttm, sum(n)::BIGINT AS version_count
FROM numbered GROUP BY order_id, status_id, deleted_flg, stretch
