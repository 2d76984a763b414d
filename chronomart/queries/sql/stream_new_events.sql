SELECT order_id, value_id AS employee_id, create_dttm, operation_type, updated_dttm
FROM (
-- include: shared/unloaded_events
) WHERE feed = 'assignment_log'
