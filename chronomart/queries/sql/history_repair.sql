WITH kept AS (
  FROM assignment_hist WHERE order_id IS NOT NULL AND valid_from_dttm IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, valid_from_dttm
                             ORDER BY valid_to_dttm DESC, deleted_flg DESC, employee_id DESC,
                                      deleted_dttm DESC, src_name DESC) = 1
)
SELECT * REPLACE (
         coalesce(strftime(lead(valid_from_dttm) OVER w - INTERVAL 1 SECOND, '%Y-%m-%d %H:%M:%S'),
                  '2999-12-31 11:00:00') AS valid_to_dttm)
FROM kept
WINDOW w AS (PARTITION BY order_id ORDER BY valid_from_dttm)
