WITH held AS (
  SELECT DISTINCT order_id, employee_id, valid_from_dttm AS lo, valid_to_dttm AS hi
  FROM assignment_hist
  WHERE NOT deleted_flg AND order_id IS NOT NULL AND employee_id IS NOT NULL AND lo <= hi
), days AS (
  SELECT *, unnest(generate_series(lo::DATE, least(hi::DATE, DATE '2025-01-31'),
                                   INTERVAL 1 DAY))::DATE AS d
  FROM held
)
SELECT employee_id, strftime(d, '%Y%m%d')::INT AS date_id, count(DISTINCT order_id) AS order_num,
       count(*) FILTER (lo::DATE < d) AS carried_in_num,
       count(*) FILTER (hi::DATE > d) AS carried_out_num,
       sum(least(epoch(hi) + 1, epoch(d + 1)) - greatest(epoch(lo), epoch(d)))::BIGINT
         AS held_seconds
FROM days GROUP BY employee_id, d
