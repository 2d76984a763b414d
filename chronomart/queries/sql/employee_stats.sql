WITH work AS (
  SELECT e.employee_id, e.employee_name, e.sex_flg, e.age_num, a.order_id, a.valid_from_dttm,
         a.valid_to_dttm, s.status_id, s.deleted_flg,
         s.valid_to_dttm IS DISTINCT FROM TIMESTAMPTZ '2999-12-31 11:00:00' AS not_open,
         CASE WHEN not_open THEN (epoch(s.valid_to_dttm) - epoch(s.valid_from_dttm))::BIGINT
         END AS secs
  FROM employee_hist e
  LEFT JOIN assignment_hist a
    ON a.employee_id = CASE WHEN e.valid_from_dttm <= e.valid_to_dttm THEN e.employee_id END
   AND a.valid_from_dttm <= a.valid_to_dttm
   AND (a.valid_from_dttm = e.valid_from_dttm
        OR (a.valid_from_dttm < e.valid_to_dttm AND e.valid_from_dttm < a.valid_to_dttm))
  LEFT JOIN status_hist s
    ON s.order_id = a.order_id AND s.valid_from_dttm <= s.valid_to_dttm
   AND (a.valid_from_dttm = s.valid_from_dttm
        OR (a.valid_from_dttm < s.valid_to_dttm AND s.valid_from_dttm < a.valid_to_dttm))
  WHERE e.valid_to_dttm >= '2025-01-31 23:00:00'
)
SELECT employee_id, max(employee_name) AS employee_name, max(sex_flg) AS sex_flg,
       max(age_num) AS age_num, count(order_id) AS orders_num,
       (((200 * sum(secs) + count(secs)) // (2 * count(secs)))::BIGINT * 0.01)::DECIMAL(14, 2)
         AS duration_avg,
       min(valid_from_dttm) AS start_dttm,
       strftime(max(valid_to_dttm) FILTER (not_open), '%Y-%m-%d %H:%M:%S') AS end_dttm,
       sum((status_id = 10001)::INT)::BIGINT AS unfulfilled_num,
       sum((status_id = 10002)::INT)::BIGINT AS collected_num,
       sum((status_id = 10003)::INT)::BIGINT AS shipped_num,
       sum((status_id = 10004)::INT)::BIGINT AS arrived_num,
       sum((status_id = 10005)::INT)::BIGINT AS received_num,
       sum((status_id = 10006)::INT)::BIGINT AS returned_num,
       sum((status_id = 10007)::INT)::BIGINT AS closed_num,
       sum(deleted_flg::INT)::BIGINT AS deleted_num
FROM work GROUP BY employee_id
