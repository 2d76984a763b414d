WITH held AS (
  SELECT DISTINCT employee_id, order_id, lo, hi
  FROM (
-- include: shared/held_pieces
  ) WHERE employee_id IS NOT NULL AND status_id IS NOT NULL AND status_id NOT IN (
-- include: shared/final_statuses
  )
), loads AS (
  SELECT employee_id, t, (sum(step) OVER (PARTITION BY employee_id ORDER BY t))::BIGINT AS orders
  FROM (SELECT employee_id, unnest([lo, hi]) AS t, unnest([1, -1]) AS step FROM held)
  WHERE to_timestamp(t) <= '2025-01-31 23:00:00'
)
SELECT employee_id, max(orders) AS peak_orders,
       to_timestamp(first(t ORDER BY orders DESC, t)) AS peak_dttm,
       last(orders ORDER BY t) AS current_orders
FROM loads GROUP BY employee_id
