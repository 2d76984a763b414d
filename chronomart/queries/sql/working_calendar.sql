WITH ranges AS (
  SELECT code, list(DISTINCT quote_dttm::DATE) AS quoted FROM rate_quotes GROUP BY code
), days AS (
  SELECT *,
         unnest(generate_series(list_min(quoted), list_max(quoted), INTERVAL 1 DAY))::DATE AS dday
  FROM ranges
)
SELECT code, dday, dayname(dday) AS weekday, list_contains(quoted, dday) AS has_quote
FROM days WHERE isodow(dday) <= 5
