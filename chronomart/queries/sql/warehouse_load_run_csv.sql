SELECT history_name, order_id, value_id, updated_dttm AS valid_from_dttm,
       operation_type = 'D' AS deleted_flg,
       CASE WHEN operation_type = 'D' THEN TIMESTAMPTZ '2025-04-30 23:00:00' END AS deleted_dttm
FROM (
-- include: shared/unloaded_events
)
