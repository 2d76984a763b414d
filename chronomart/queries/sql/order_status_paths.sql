WITH steps AS (
  SELECT order_id, status_id, row_number() OVER w AS n
  FROM status_hist
  WHERE NOT deleted_flg AND order_id IS NOT NULL AND status_id IS NOT NULL
    AND valid_from_dttm IS NOT NULL
  WINDOW w AS (PARTITION BY order_id ORDER BY valid_from_dttm, valid_to_dttm, status_id)
  QUALIFY status_id IS DISTINCT FROM lag(status_id) OVER w
), paths AS (
  SELECT string_agg(status_id, '>' ORDER BY n) AS path, count(*) AS step_num
  FROM steps GROUP BY order_id
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, step_num, path))::INT AS path_rank,
       path, step_num, count(*) AS order_num
FROM paths GROUP BY path, step_num
QUALIFY path_rank <= 20
