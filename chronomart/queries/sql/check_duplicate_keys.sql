SELECT history_name, order_id, valid_from_dttm, count(*) AS row_count,
       count(DISTINCT (value_id, valid_to_dttm, deleted_flg, deleted_dttm, src_name))
         AS distinct_rows
FROM (
-- include: shared/both_histories
) GROUP BY ALL HAVING count(*) > 1
