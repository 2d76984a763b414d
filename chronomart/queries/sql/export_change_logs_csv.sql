SELECT feed,
       concat(order_id, ',', value_id, ',', strftime(create_dttm, '%Y-%m-%d %H:%M:%S+00'), ',',
              operation_type, ',', strftime(updated_dttm, '%Y-%m-%d %H:%M:%S+00')) AS record_text
FROM (
-- include: shared/both_logs
)
