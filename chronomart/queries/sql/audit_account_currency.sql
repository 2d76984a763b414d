SELECT account_num, cur_cd, nullif(currency_reason, 'missing') = 'ok' AS is_valid,
       currency_reason AS reason
FROM (
-- include: shared/account_reasons
)
