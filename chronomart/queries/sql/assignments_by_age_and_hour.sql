WITH taken AS (
  SELECT DISTINCT order_id, employee_id, valid_from_dttm AS t
  FROM assignment_hist
  WHERE NOT deleted_flg AND order_id IS NOT NULL AND employee_id IS NOT NULL AND t IS NOT NULL
), labelled AS (
  SELECT a.*, sex_flg,
         CASE WHEN age_num BETWEEN 0 AND 12 THEN 'child' WHEN age_num BETWEEN 13 AND 19 THEN 'teen'
              WHEN age_num BETWEEN 20 AND 34 THEN 'YA' WHEN age_num BETWEEN 35 AND 49 THEN 'MA'
              ELSE 'OA' END AS age_group,
         CASE WHEN hour(t) < 5 THEN 'night' WHEN hour(t) < 10 THEN 'morning'
              WHEN hour(t) < 17 THEN 'afternoon' ELSE 'evening' END AS hour_band
  FROM taken a
  LEFT JOIN employee_hist e
    ON e.employee_id = a.employee_id AND t BETWEEN valid_from_dttm AND valid_to_dttm
  QUALIFY row_number() OVER (PARTITION BY order_id, a.employee_id, t
                             ORDER BY valid_from_dttm DESC) = 1
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY age_group, hour_band, employee_id) AS votes FROM labelled
)
SELECT age_group, hour_band, count(*) AS assignment_num,
       count(DISTINCT employee_id) AS employee_num,
       (round(100 * sum(sex_flg::INT) / count(sex_flg)) / 100)::DECIMAL(14, 2) AS male_prp_num,
       first(employee_id ORDER BY votes DESC, t, employee_id) AS most_active_employee_id
FROM counted GROUP BY age_group, hour_band
