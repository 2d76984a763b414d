WITH histories AS (
-- include: shared/both_histories
), days AS (
  SELECT unnest(generate_series(earliest, DATE '2025-04-30', INTERVAL 1 DAY))::DATE AS d
  FROM (SELECT min(valid_from_dttm)::DATE AS earliest FROM histories)
)
SELECT strftime(d, '%Y%m%d')::INT AS date_id, d AS date_actual, year(d)::INT AS year,
       quarter(d)::INT AS quarter, month(d)::INT AS month, week(d)::INT AS week,
       day(d)::INT AS day_of_month, isodow(d)::INT AS day_of_week,
       isodow(d) <= 5 AS is_weekday, isodow(d) > 5 AS is_holiday, year(d)::INT AS fiscal_year
FROM days
