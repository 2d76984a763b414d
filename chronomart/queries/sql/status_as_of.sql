SELECT order_id, status_id, valid_from_dttm,
       strftime(valid_to_dttm, '%Y-%m-%d %H:%M:%S') AS valid_to_dttm, deleted_flg, deleted_dttm
FROM status_hist h
WHERE TIMESTAMPTZ '2025-01-15 12:00:00' BETWEEN h.valid_from_dttm AND h.valid_to_dttm
