WITH times AS (
  SELECT snapshot_dttm, row_number() OVER w AS n, lead(snapshot_dttm) OVER w AS following
  FROM (SELECT DISTINCT snapshot_dttm FROM employee_snapshots)
  WINDOW w AS (ORDER BY snapshot_dttm)
), numbered AS (
  SELECT *, n - row_number() OVER (PARTITION BY employee_id, employee_name, sex_flg ORDER BY n)
              AS run,
         n = min(n) OVER (PARTITION BY employee_id) AS is_debut
  FROM employee_snapshots JOIN times USING (snapshot_dttm)
), runs AS (
  SELECT employee_id, employee_name, sex_flg, first(age_num ORDER BY n) AS age_num,
         if(bool_or(is_debut), to_timestamp(0), min(snapshot_dttm)) AS valid_from_dttm,
         last(following ORDER BY n) AS t
  FROM numbered GROUP BY employee_id, employee_name, sex_flg, run
)
SELECT r.* EXCLUDE (t),
       coalesce(strftime(if(s.employee_id IS NULL, t, t - INTERVAL 1 SECOND), '%Y-%m-%d %H:%M:%S'),
                '2999-12-31 11:00:00') AS valid_to_dttm,
       t IS NOT NULL AND s.employee_id IS NULL AS deleted_flg,
       CASE WHEN s.employee_id IS NULL THEN t END AS deleted_dttm
FROM runs r LEFT JOIN employee_snapshots s ON s.employee_id = r.employee_id AND s.snapshot_dttm = t
