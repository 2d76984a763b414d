WITH records AS (
-- include: shared/csv_fields
), events AS (
  SELECT DISTINCT try_cast(field[1] AS BIGINT) AS order_id,
         try_cast(field[2] AS BIGINT) AS status_id, try_cast(field[3] AS TIMESTAMPTZ) AS created,
         field[4] AS operation, try_cast(field[5] AS TIMESTAMPTZ) AS valid_from_dttm
  FROM records WHERE feed = 'status_log'
  QUALIFY count(problem) OVER (PARTITION BY file_name) = 0
)
SELECT order_id, status_id, valid_from_dttm,
       coalesce(strftime(lead(valid_from_dttm) OVER w - INTERVAL 1 SECOND, '%Y-%m-%d %H:%M:%S'),
                '2999-12-31 11:00:00') AS valid_to_dttm,
       operation IS NOT DISTINCT FROM 'D' AS deleted_flg
FROM events WHERE valid_from_dttm IS NOT NULL
WINDOW w AS (PARTITION BY order_id
             ORDER BY valid_from_dttm, CASE operation WHEN 'I' THEN 1 WHEN 'D' THEN 3 ELSE 2 END,
                      status_id NULLS FIRST)
