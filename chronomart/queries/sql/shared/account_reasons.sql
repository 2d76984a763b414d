WITH digits AS (
  SELECT *, regexp_full_match(account_num, '[0-9]{20}') AS is_account,
         [ascii(x) - 48 FOR x IN string_split(inn, '')] AS tax,
         [ascii(x) - 48 FOR x IN string_split(if(is_corr, '0' || bic[5:6], bic[7:9]) || account_num,
                                              '')] AS keyed,
         [3, 7, 2, 4, 10, 3, 5, 9, 4, 6, 8] AS weight
  FROM bank_accounts
)
SELECT * EXCLUDE (is_account, tax, keyed, weight),
       CASE WHEN inn IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(inn, '[0-9]{10}([0-9]{2})?') THEN 'format'
            WHEN list_bool_and([list_sum([tax[i] * weight[i + 12 - p] FOR i IN range(1, p)])
                                  % 11 % 10 = tax[p]
                                FOR p IN if(len(tax) = 10, [10], [11, 12])]) THEN 'ok'
            ELSE 'checksum'
       END AS tax_reason,
       CASE WHEN account_num IS NULL OR bic IS NULL OR is_corr IS NULL THEN 'missing'
            WHEN NOT is_account THEN 'account_format'
            WHEN NOT regexp_full_match(bic, '04[0-9]{7}') THEN 'bic_format'
            WHEN list_sum([keyed[i] * [3, 7, 1][i % 3 + 1] FOR i IN range(1, 24)]) % 10 = 0
              THEN 'ok'
            ELSE 'checksum'
       END AS checksum_reason,
       CASE WHEN account_num IS NULL OR balance_account_cd IS NULL THEN 'missing'
            WHEN NOT is_account THEN 'account_format'
            WHEN NOT regexp_full_match(balance_account_cd, '[0-9]{5}') THEN 'code_format'
            WHEN account_num[1:5] = balance_account_cd THEN 'ok'
            ELSE 'mismatch'
       END AS balance_reason,
       CASE WHEN account_num IS NULL OR cur_cd IS NULL THEN 'missing'
            WHEN NOT is_account THEN 'account_format'
            WHEN NOT regexp_full_match(cur_cd, '[0-9]{3}') THEN 'code_format'
            WHEN account_num[6:8] = cur_cd THEN 'ok'
            ELSE 'mismatch'
       END AS currency_reason
FROM digits
