SELECT code, date_trunc('month', dday)::DATE AS month_start, count(*) AS day_count,
       first(quote_value ORDER BY dday) AS open_value,
       last(quote_value ORDER BY dday) AS close_value,
       min(quote_value) AS min_value, max(quote_value) AS max_value, avg(quote_value) AS avg_value
FROM (
-- include: shared/carried_quotes
) WHERE quote_date IS NOT NULL
GROUP BY ALL
