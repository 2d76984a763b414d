WITH orders AS (
  SELECT min(valid_from_dttm)::DATE AS began,
         (min(valid_from_dttm) FILTER (status_id = 10005 AND NOT deleted_flg))::DATE AS handed,
         bool_or(status_id = 10006 AND NOT deleted_flg) AS returned, bool_or(deleted_flg) AS deleted
  FROM status_hist WHERE order_id IS NOT NULL AND valid_from_dttm IS NOT NULL
  GROUP BY order_id
), timed AS (
  SELECT *, len([d FOR d IN generate_series(began + 1, handed, INTERVAL 1 DAY) IF isodow(d) <= 5])
              AS lead_time
  FROM orders
)
SELECT date_trunc('week', began)::DATE AS week_start, count(*) AS order_num,
       count(handed) AS handed_num, count(*) FILTER (returned) AS returned_num,
       count(*) FILTER (deleted) AS deleted_num,
       avg(lead_time) AS avg_working_days, max(lead_time)::INT AS max_working_days
FROM timed GROUP BY ALL
