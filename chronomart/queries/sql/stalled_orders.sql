WITH latest AS (
  FROM (
-- include: shared/both_histories
  ) WHERE order_id IS NOT NULL
      AND TIMESTAMPTZ '2025-01-31 23:00:00' BETWEEN valid_from_dttm AND valid_to_dttm
  QUALIFY row_number() OVER (PARTITION BY history_name, order_id
                             ORDER BY valid_from_dttm DESC, deleted_flg DESC, value_id DESC) = 1
)
SELECT s.order_id, s.value_id AS status_id, s.valid_from_dttm AS since_dttm,
       (epoch(TIMESTAMPTZ '2025-01-31 23:00:00') - epoch(s.valid_from_dttm))::BIGINT
         AS idle_seconds,
       a.value_id AS employee_id
FROM latest s
LEFT JOIN latest a ON a.order_id = s.order_id AND a.history_name = 'assignment_hist'
                  AND NOT a.deleted_flg
WHERE s.history_name = 'status_hist' AND NOT s.deleted_flg AND idle_seconds > 72 * 3600
  AND NOT EXISTS (FROM status_dict_hist d
                  WHERE d.status_id = s.value_id AND d.next_status_list = [d.status_id]
                    AND '2025-01-31 23:00:00' BETWEEN d.valid_from_dttm AND d.valid_to_dttm)
