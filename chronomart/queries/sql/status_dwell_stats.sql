WITH versions AS (
  SELECT *, epoch(nullif(valid_to_dttm, TIMESTAMPTZ '2999-12-31 11:00:00'))::BIGINT AS closed_end,
         closed_end - epoch(valid_from_dttm)::BIGINT AS secs
  FROM status_hist WHERE valid_from_dttm <= valid_to_dttm
)
SELECT status_id, count(*) AS version_num, count(DISTINCT order_id) AS order_num,
       count(*) FILTER (deleted_flg) AS deleted_num, count(*) - count(secs) AS open_num,
       (((200 * sum(secs) + count(secs)) // (2 * count(secs)))::BIGINT * 0.01)::DECIMAL(14, 2)
         AS avg_seconds,
       list(secs ORDER BY secs)[(count(secs) + 1) // 2] AS median_seconds, max(secs) AS max_seconds,
       max(closed_end) - epoch(min(valid_from_dttm))::BIGINT AS span_seconds
FROM versions GROUP BY status_id
