WITH applied AS (
-- include: cdc_apply
), series AS (
  FROM order_snapshots
  UNION ALL BY NAME
  SELECT *, TIMESTAMPTZ '2025-04-30 23:00:00' AS snapshot_dttm FROM applied
), times AS (
  SELECT snapshot_dttm AS log_dttm, lag(snapshot_dttm) OVER (ORDER BY snapshot_dttm) AS previous
  FROM (SELECT snapshot_dttm FROM series UNION SELECT TIMESTAMPTZ '2025-04-30 23:00:00')
  QUALIFY previous IS NOT NULL
), compared AS (
  SELECT log_dttm,
         CASE WHEN a.snapshot_dttm IS NULL THEN 'I' WHEN b.snapshot_dttm IS NULL THEN 'D' ELSE 'U'
         END AS operation,
         operation <> 'U' OR a.create_dttm IS DISTINCT FROM b.create_dttm AS in_both,
         in_both OR a.status_id IS DISTINCT FROM b.status_id AS in_status,
         in_both OR a.employee_id IS DISTINCT FROM b.employee_id AS in_assignment
  FROM (FROM series JOIN times ON snapshot_dttm = previous) a
  FULL JOIN (FROM series JOIN times ON snapshot_dttm = log_dttm) b USING (order_id, log_dttm)
), tasks AS (
  SELECT *, unnest(['I', 'U', 'D']) AS operation,
         unnest(['src_create_orders', 'src_update_orders', 'src_delete_orders']) AS task_name
  FROM times
)
SELECT log_dttm, task_name,
       CASE WHEN log_dttm = '2025-04-30 23:00:00' THEN (
         SELECT count(DISTINCT order_id) FROM status_log
         WHERE operation_type = tasks.operation AND updated_dttm > tasks.previous
       ) END AS rows_exp,
       count(*) FILTER (in_status) AS rows_ord_upd, count(*) FILTER (in_assignment) AS rows_emp_upd
FROM tasks LEFT JOIN compared USING (log_dttm, operation)
GROUP BY log_dttm, task_name, tasks.operation, tasks.previous
