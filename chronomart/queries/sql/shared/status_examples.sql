WITH events AS (
  SELECT order_id, updated_dttm, max(status_id) AS status_id
  FROM status_log
  WHERE operation_type <> 'D' AND order_id IS NOT NULL AND status_id IS NOT NULL
    AND updated_dttm IS NOT NULL
  GROUP BY ALL
)
SELECT *, lead(status_id) OVER w AS next_status_id,
       (epoch(lead(updated_dttm) OVER w) - epoch(updated_dttm))::BIGINT AS actual_seconds,
       lead(updated_dttm) OVER w >= '2025-04-01' AS held_out
FROM events
WINDOW w AS (PARTITION BY order_id ORDER BY updated_dttm)
QUALIFY next_status_id IS NOT NULL
