WITH staffed AS (
-- include: shared/staffed_versions
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY order_id, known_id) AS votes,
         row_number() OVER (PARTITION BY order_id
                            ORDER BY s_from, a_from, e_from, d_from, status_id, employee_id) AS n
  FROM staffed WHERE d_to >= '2025-01-31 23:00:00'
)
SELECT order_id,
       first(status_name ORDER BY n) AS first_status, last(status_name ORDER BY n) AS last_status,
       max(deleted_flg) AS deleted_flg, min(s_from) AS start_dttm,
       max(s_to) FILTER (s_to <> '2999-12-31 11:00:00') AS end_dttm,
       max(deleted_dttm) AS deleted_dttm,
       (epoch(end_dttm) - epoch(start_dttm))::DECIMAL(14, 2) AS duration,
       first(employee_name ORDER BY n) AS first_emp, last(employee_name ORDER BY n) AS last_emp,
       first(employee_name ORDER BY votes DESC, n) AS most_active_emp,
       count(DISTINCT employee_id) AS employee_num,
       (round(100 * sum(sex_flg::INT) / count(sex_flg)) / 100)::DECIMAL(14, 2) AS male_prp_num,
       (1 - male_prp_num)::DECIMAL(14, 2) AS female_prp_num,
       min(age_num) AS min_age_num, max(age_num) AS max_age_num,
       (round(100 * sum(age_num) / count(age_num)) / 100)::DECIMAL(14, 2) AS avg_age_num
FROM ranked GROUP BY order_id
