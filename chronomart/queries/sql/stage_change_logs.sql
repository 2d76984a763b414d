WITH logs AS (
-- include: shared/both_logs
)
SELECT feed, order_id, value_id, create_dttm, operation_type, updated_dttm AS update_dttm,
       sha256(array_to_string(
         [coalesce(strlen(x) || ':' || x, 'N')
          FOR x IN [order_id::VARCHAR, value_id::VARCHAR, epoch_us(create_dttm)::VARCHAR,
                    operation_type, epoch_us(updated_dttm)::VARCHAR]], '')) AS hash,
       'oltp_cdc_src_system' AS src_name, TIMESTAMPTZ '2025-04-30 23:00:00' AS load_dttm
FROM logs
