SELECT feed, order_id, coalesce(max(updated_dttm), max(create_dttm)) AS last_dttm
FROM (
-- include: shared/both_logs
) GROUP BY ALL
