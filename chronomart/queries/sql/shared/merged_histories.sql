WITH events AS (
-- include: shared/unloaded_events
), stored AS (
-- include: shared/both_histories
), versions AS (
  SELECT *, 0 AS origin FROM stored
  UNION ALL
  SELECT history_name, order_id, value_id, updated_dttm, NULL,
         operation_type IS NOT DISTINCT FROM 'D',
         CASE WHEN operation_type = 'D' THEN TIMESTAMPTZ '2025-04-30 23:00:00' END,
         'oltp_cdc_src_system', CASE operation_type WHEN 'I' THEN 1 WHEN 'D' THEN 3 ELSE 2 END
  FROM events
)
SELECT history_name, order_id, value_id, valid_from_dttm, valid_to_dttm AS old_end,
       CASE WHEN valid_from_dttm IS NULL OR max(origin) OVER whole = 0 THEN valid_to_dttm
            ELSE coalesce(lead(valid_from_dttm) OVER lined_up - INTERVAL 1 SECOND,
                          TIMESTAMPTZ '2999-12-31 11:00:00')
       END AS new_end,
       deleted_flg, deleted_dttm, src_name, origin > 0 AS is_new
FROM versions
WINDOW whole AS (PARTITION BY history_name, order_id),
       lined_up AS (PARTITION BY history_name, order_id
                    ORDER BY valid_from_dttm NULLS FIRST, origin, valid_to_dttm NULLS FIRST,
                             value_id NULLS FIRST, deleted_flg, deleted_dttm NULLS FIRST, src_name)
