SELECT code, d::DATE AS dday,
       first(quote_value ORDER BY quote_dttm DESC, quote_id DESC, quote_value DESC) AS quote_value,
       dayname(d) AS weekday
FROM (SELECT *, unnest(generate_series(quote_dttm::DATE, DATE '2025-04-30', INTERVAL 1 DAY)) AS d
      FROM rate_quotes WHERE isodow(quote_dttm) <= 5)
WHERE isodow(d) <= 5
GROUP BY code, d
