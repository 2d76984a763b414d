SELECT 'order_timeline' AS report_name, count(*) AS row_count FROM (
-- include: order_timeline
) UNION ALL SELECT 'order_state', count(*) FROM (
-- include: order_state
) UNION ALL SELECT 'order_state_direct', count(*) FROM (
-- include: order_state_direct
) UNION ALL SELECT 'employee_stats', count(*) FROM (
-- include: employee_stats
) UNION ALL SELECT 'order_stats', count(*) FROM (
-- include: order_stats
) UNION ALL SELECT 'daily_facts', count(*) FROM (
-- include: daily_facts
) UNION ALL SELECT 'daily_order_stats', count(*) FROM (
-- include: daily_order_stats
) UNION ALL SELECT 'daily_staff_stats', count(*) FROM (
-- include: daily_staff_stats
)
