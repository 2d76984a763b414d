SELECT employee_id, status_id, count(DISTINCT order_id) AS order_num,
       sum(hi - lo)::BIGINT AS held_seconds
FROM (
-- include: shared/held_pieces
) WHERE employee_id IS NOT NULL AND status_id IS NOT NULL
GROUP BY ALL
