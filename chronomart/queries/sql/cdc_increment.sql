SELECT order_id, value_id AS status_id, create_dttm, operation_type, updated_dttm,
       EXISTS (FROM status_hist h
               WHERE h.order_id IS NOT DISTINCT FROM e.order_id
                 AND h.valid_from_dttm > e.updated_dttm) AS is_late
FROM (
-- include: shared/unloaded_events
) e WHERE feed = 'status_log'
