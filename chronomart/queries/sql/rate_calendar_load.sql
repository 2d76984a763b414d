SELECT c.code, d::DATE AS dday,
       first(quote_value ORDER BY quote_dttm DESC, quote_id DESC, quote_value DESC) AS quote_value,
       dayname(d) AS weekday
FROM (SELECT DISTINCT code FROM rate_quotes) c
CROSS JOIN generate_series(DATE '2024-05-06', DATE '2025-04-30', INTERVAL 1 DAY) days(d)
LEFT JOIN (FROM rate_quotes WHERE isodow(quote_dttm) <= 5 AND quote_dttm >= '2024-05-06') q
  ON q.code = c.code AND q.quote_dttm::DATE <= d::DATE
WHERE isodow(d) <= 5
GROUP BY c.code, d
