SELECT account_num, a.counterparty_id, opened_date,
       count(h.counterparty_id) OVER (PARTITION BY n) AS match_count, version_id, counterparty_name
FROM (SELECT *, row_number() OVER () AS n FROM bank_accounts) a
LEFT JOIN counterparty_hist h
  ON h.counterparty_id = a.counterparty_id
 AND effective_from_date <= opened_date AND opened_date < effective_to_date
QUALIFY row_number() OVER (
  PARTITION BY n ORDER BY effective_from_date DESC, version_id DESC, counterparty_name DESC) = 1
