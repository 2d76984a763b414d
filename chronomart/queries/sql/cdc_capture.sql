WITH times AS (
  SELECT snapshot_dttm, lag(snapshot_dttm) OVER (ORDER BY snapshot_dttm) AS previous
  FROM (SELECT DISTINCT snapshot_dttm FROM order_snapshots)
  QUALIFY previous IS NOT NULL
), copies AS (
  SELECT unnest(['status_log', 'assignment_log']) AS feed, order_id,
         unnest([status_id, employee_id]) AS value_id, create_dttm, snapshot_dttm AS taken
  FROM order_snapshots
)
SELECT feed, order_id,
       if(b.taken IS NULL, a.value_id, b.value_id) AS value_id,
       if(b.taken IS NULL, a.create_dttm, b.create_dttm) AS create_dttm,
       CASE WHEN a.taken IS NULL THEN 'I' WHEN b.taken IS NULL THEN 'D' ELSE 'U'
       END AS operation_type,
       snapshot_dttm AS updated_dttm
FROM (FROM copies JOIN times ON taken = previous) a
FULL JOIN (FROM copies JOIN times ON taken = snapshot_dttm) b USING (feed, order_id, snapshot_dttm)
WHERE operation_type <> 'U' OR a.value_id IS DISTINCT FROM b.value_id
   OR a.create_dttm IS DISTINCT FROM b.create_dttm
