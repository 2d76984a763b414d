SELECT account_num, inn, nullif(tax_reason, 'missing') = 'ok' AS is_valid, tax_reason AS reason
FROM (
-- include: shared/account_reasons
)
