SELECT account_num, bic, is_corr, nullif(checksum_reason, 'missing') = 'ok' AS is_valid,
       checksum_reason AS reason
FROM (
-- include: shared/account_reasons
)
