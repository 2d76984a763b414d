SELECT order_id, value_id AS employee_id, valid_from_dttm,
       strftime(new_end, '%Y-%m-%d %H:%M:%S') AS valid_to_dttm, deleted_flg, deleted_dttm, src_name
FROM (
-- include: shared/merged_histories
) WHERE history_name = 'assignment_hist'
