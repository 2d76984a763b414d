SELECT to_timestamp(floor(epoch(updated_dttm) / 600) * 600) AS window_start,
       count(*) FILTER (operation_type = 'I') AS insert_num,
       count(*) FILTER (operation_type = 'U') AS update_num,
       count(*) FILTER (operation_type = 'D') AS delete_num,
       count(*) FILTER (order_id IS NULL) AS null_key_num
FROM status_log WHERE updated_dttm IS NOT NULL
GROUP BY ALL
