SELECT order_id, status_id, create_dttm, updated_dttm
FROM status_log WHERE order_id IS NOT NULL AND updated_dttm IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id
                           ORDER BY updated_dttm DESC, strpos('IUD', operation_type) DESC,
                                    status_id DESC, create_dttm DESC) = 1
    AND operation_type <> 'D'
