SELECT account_num, balance_account_cd, bic, is_corr, cur_cd, inn, counterparty_id, opened_date,
       balance_reason AS reason
FROM (
-- include: shared/account_reasons
) WHERE balance_reason NOT IN ('ok', 'missing')
