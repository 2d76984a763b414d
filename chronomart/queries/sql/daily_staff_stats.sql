WITH counted AS (
  SELECT *, CASE WHEN age_num BETWEEN 0 AND 12 THEN 'child'
                 WHEN age_num BETWEEN 13 AND 19 THEN 'teen'
                 WHEN age_num BETWEEN 20 AND 34 THEN 'YA'
                 WHEN age_num BETWEEN 35 AND 49 THEN 'MA' ELSE 'OA' END AS age_group,
         count(*) OVER (PARTITION BY day, age_group) AS age_votes,
         count(*) OVER (PARTITION BY day, known_id) AS employee_votes
  FROM (
-- include: shared/dated_facts
  )
)
SELECT date_id, min(started) AS first_order_start_dttm, max(ended) AS last_order_end_dttm,
       count(employee_id) AS employee_num, count(DISTINCT employee_id) AS uniq_employee_num,
       (round(100 * sum(sex_flg::INT) / nullif(employee_num, 0)) / 100)::DECIMAL(14, 2)
         AS male_prp_num,
       (1 - male_prp_num)::DECIMAL(14, 2) AS female_prp_num, avg(age_num) AS avg_age_num,
       first(age_group ORDER BY age_votes DESC, started, age_group) AS most_active_age_group,
       first(employee_name ORDER BY employee_votes DESC, started, known_id, employee_name)
         AS most_active_emp,
       first(start_band ORDER BY start_votes DESC, started) AS most_freq_start_int,
       first(end_band ORDER BY end_votes DESC, ended DESC) AS most_freq_end_int
FROM counted GROUP BY date_id
