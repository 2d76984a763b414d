WITH logs AS (
-- include: shared/both_logs
), snapshot AS (
  FROM order_snapshots WHERE snapshot_dttm = (SELECT max(snapshot_dttm) FROM order_snapshots)
), last_events AS (
  FROM logs
  WHERE order_id IS NOT NULL
    AND updated_dttm > (SELECT coalesce(max(snapshot_dttm), '-infinity') FROM snapshot)
  QUALIFY row_number() OVER (PARTITION BY feed, order_id
                             ORDER BY updated_dttm DESC, strpos('IUD', operation_type) DESC,
                                      value_id DESC, create_dttm DESC) = 1
)
SELECT order_id,
       if(s.feed IS NULL, o.status_id, s.value_id) AS status_id,
       CASE WHEN a.feed IS NULL THEN o.employee_id WHEN a.operation_type <> 'D' THEN a.value_id
       END AS employee_id,
       if(s.feed IS NULL, o.create_dttm, s.create_dttm) AS create_dttm
FROM snapshot o
FULL JOIN (FROM last_events WHERE feed = 'status_log') s USING (order_id)
LEFT JOIN (FROM last_events WHERE feed = 'assignment_log') a USING (order_id)
WHERE s.operation_type IS DISTINCT FROM 'D'
