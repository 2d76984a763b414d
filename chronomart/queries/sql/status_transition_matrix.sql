SELECT from_status_id, to_status_id, count(*) AS change_num, count(DISTINCT order_id) AS order_num,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status_id) AS share,
       avg(epoch(changed_dttm) - epoch(since_dttm)) AS avg_seconds
FROM (
-- include: shared/status_changes
) GROUP BY from_status_id, to_status_id
