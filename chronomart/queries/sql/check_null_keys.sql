SELECT * EXCLUDE (order_id) REPLACE (strftime(valid_to_dttm, '%Y-%m-%d %H:%M:%S') AS valid_to_dttm)
FROM (
-- include: shared/both_histories
) WHERE order_id IS NULL
