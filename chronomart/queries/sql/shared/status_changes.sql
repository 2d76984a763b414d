SELECT order_id, lag(status_id) OVER w AS from_status_id, status_id AS to_status_id,
       lag(valid_from_dttm) OVER w AS since_dttm, valid_from_dttm AS changed_dttm
FROM status_hist
WHERE order_id IS NOT NULL AND valid_from_dttm IS NOT NULL
WINDOW w AS (PARTITION BY order_id ORDER BY valid_from_dttm, valid_to_dttm, status_id, deleted_flg)
QUALIFY NOT deleted_flg AND NOT lag(deleted_flg) OVER w AND from_status_id <> to_status_id
