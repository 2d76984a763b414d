WITH days AS (
  SELECT unnest(generate_series(earliest, DATE '2025-01-31', INTERVAL 1 DAY))::DATE AS d
  FROM (SELECT min(valid_from_dttm)::DATE AS earliest FROM status_hist)
), counts AS (
  SELECT d, status_id, count(DISTINCT order_id) AS order_num
  FROM days JOIN status_hist
    ON (d + TIME '23:59:59')::TIMESTAMPTZ BETWEEN valid_from_dttm AND valid_to_dttm
  WHERE NOT deleted_flg AND order_id IS NOT NULL
  GROUP BY ALL
)
SELECT strftime(c.d, '%Y%m%d')::INT AS date_id, c.status_id, c.order_num,
       c.order_num - coalesce(p.order_num, 0) AS change_num
FROM counts c LEFT JOIN counts p ON p.d = c.d - 1 AND p.status_id IS NOT DISTINCT FROM c.status_id
