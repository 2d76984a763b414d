WITH snapshot AS (
  FROM order_snapshots WHERE snapshot_dttm = (SELECT min(snapshot_dttm) FROM order_snapshots)
), live AS (
  SELECT order_id, count(*) AS n, CASE WHEN count(*) = 1 THEN min(status_id) END AS status_id
  FROM status_hist
  WHERE NOT deleted_flg AND order_id IS NOT NULL
    AND (SELECT min(snapshot_dttm) FROM snapshot) BETWEEN valid_from_dttm AND valid_to_dttm
  GROUP BY order_id
)
SELECT order_id,
       CASE WHEN n IS NULL THEN 'missing_in_history'
            WHEN snapshot_dttm IS NULL THEN 'missing_in_source'
            WHEN n > 1 THEN 'several_versions'
            WHEN snapshot.status_id IS DISTINCT FROM live.status_id THEN 'status_differs'
       END AS problem,
       snapshot.status_id AS source_status_id, live.status_id AS history_status_id,
       coalesce(n, 0) AS live_versions
FROM snapshot FULL JOIN live USING (order_id)
WHERE problem IS NOT NULL
