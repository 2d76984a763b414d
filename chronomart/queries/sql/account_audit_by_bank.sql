WITH failures AS (
  SELECT bic, [reason NOT IN ('ok', 'missing')
               FOR reason IN [tax_reason, balance_reason, currency_reason, checksum_reason]]
                AS fails
  FROM (
-- include: shared/account_reasons
  )
)
SELECT bic, count(*) AS row_count,
       count(*) FILTER (fails[1]) AS tax_failed, count(*) FILTER (fails[2]) AS balance_failed,
       count(*) FILTER (fails[3]) AS currency_failed, count(*) FILTER (fails[4]) AS checksum_failed,
       count(*) FILTER (list_bool_or(fails)) AS any_failed
FROM failures GROUP BY bic
