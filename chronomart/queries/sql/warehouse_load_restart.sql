WITH logs AS (
-- include: shared/both_logs
)
SELECT feed, order_id, value_id, updated_dttm AS valid_from_dttm,
       coalesce(strftime(lead(updated_dttm) OVER w - INTERVAL 1 SECOND, '%Y-%m-%d %H:%M:%S'),
                '2999-12-31 11:00:00') AS valid_to_dttm,
       operation_type = 'D' AS deleted_flg,
       CASE WHEN operation_type <> 'D' THEN NULL
            WHEN updated_dttm <= '2025-02-28 23:00:00' THEN TIMESTAMPTZ '2025-02-28 23:00:00'
            WHEN updated_dttm <= '2025-03-31 23:00:00' THEN TIMESTAMPTZ '2025-03-31 23:00:00'
            ELSE TIMESTAMPTZ '2025-04-30 23:00:00'
       END AS deleted_dttm
FROM (SELECT DISTINCT * FROM logs WHERE updated_dttm IS NOT NULL)
WINDOW w AS (PARTITION BY feed, order_id
             ORDER BY updated_dttm, strpos('IUD', operation_type), value_id NULLS FIRST)
