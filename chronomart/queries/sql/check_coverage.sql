WITH lined_up AS (
  SELECT counterparty_id, version_id, effective_from_date, effective_to_date,
         lead(effective_from_date, 1, DATE '2999-12-31') OVER (
           PARTITION BY counterparty_id
           ORDER BY effective_from_date, effective_to_date, version_id, n) AS next_eff_from,
         lag(effective_to_date, 1, DATE '1900-01-01') OVER (
           PARTITION BY counterparty_id
           ORDER BY effective_to_date, effective_from_date, version_id, n) AS prev_eff_to
  FROM (SELECT *, row_number() OVER () AS n FROM counterparty_hist)
)
FROM lined_up
WHERE (effective_to_date <> next_eff_from OR effective_from_date <> prev_eff_to)
  AND (effective_from_date <> '1900-01-01' OR effective_to_date <> '2999-12-31')
