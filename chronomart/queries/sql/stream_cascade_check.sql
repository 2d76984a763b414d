SELECT s.order_id, s.operation_type, s.updated_dttm, min(a.updated_dttm) AS assignment_dttm,
       (epoch(min(a.updated_dttm)) - epoch(s.updated_dttm))::BIGINT AS lag_seconds
FROM status_log s
LEFT JOIN assignment_log a
  ON a.order_id = s.order_id AND a.operation_type = s.operation_type
 AND a.updated_dttm BETWEEN s.updated_dttm AND s.updated_dttm + INTERVAL 1 HOUR
WHERE s.operation_type IN ('I', 'D') AND s.order_id IS NOT NULL AND s.updated_dttm IS NOT NULL
GROUP BY s.order_id, s.operation_type, s.updated_dttm
