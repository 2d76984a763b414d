WITH lined_up AS (
  SELECT *, lead(valid_from_dttm) OVER (PARTITION BY history_name, order_id
                                        ORDER BY valid_from_dttm, valid_to_dttm) AS next_from_dttm,
         (epoch(next_from_dttm) - epoch(valid_to_dttm))::BIGINT - 1 AS offset_seconds
  FROM (
-- include: shared/both_histories
  )
)
SELECT history_name, order_id, valid_from_dttm,
       strftime(valid_to_dttm, '%Y-%m-%d %H:%M:%S') AS valid_to_dttm, next_from_dttm,
       offset_seconds, if(offset_seconds > 0, 'gap', 'overlap') AS problem
FROM lined_up
WHERE offset_seconds <> 0 AND next_from_dttm <> '2999-12-31 11:00:00'
