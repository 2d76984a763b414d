WITH from_timeline AS (
-- include: order_state
), direct AS (
-- include: order_state_direct
)
SELECT order_id, coalesce(a.n, 0) AS timeline_rows, coalesce(b.n, 0) AS direct_rows
FROM (SELECT order_id, count(*) AS n FROM from_timeline GROUP BY ALL) a
FULL JOIN (SELECT order_id, count(*) AS n FROM direct GROUP BY ALL) b USING (order_id)
WHERE order_id IS NOT NULL AND timeline_rows <> direct_rows
