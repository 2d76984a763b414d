WITH logged AS (
-- include: shared/both_logs
), loaded AS (
-- include: shared/both_histories
)
SELECT DISTINCT l.*
FROM logged l
ANTI JOIN loaded h
  ON h.history_name = l.history_name AND h.order_id IS NOT DISTINCT FROM l.order_id
 AND h.value_id IS NOT DISTINCT FROM l.value_id AND h.valid_from_dttm = l.updated_dttm
 AND h.deleted_flg = (l.operation_type IS NOT DISTINCT FROM 'D')
WHERE l.updated_dttm IS NOT NULL
