WITH taken AS (
  SELECT max(snapshot_dttm) AS t FROM employee_snapshots
), snapshot AS (
  FROM employee_snapshots WHERE snapshot_dttm = (SELECT t FROM taken)
), compared AS (
  SELECT h.*, t,
         CASE WHEN t IS NULL OR h.valid_to_dttm <> '2999-12-31 11:00:00' THEN 'past'
              WHEN s.employee_id IS NULL THEN 'gone'
              WHEN s.employee_name IS DISTINCT FROM h.employee_name
                OR s.sex_flg IS DISTINCT FROM h.sex_flg THEN 'changed'
              ELSE 'same'
         END AS fate
  FROM taken, employee_hist h LEFT JOIN snapshot s ON s.employee_id = h.employee_id
)
SELECT employee_id, employee_name, sex_flg, age_num, valid_from_dttm,
       strftime(CASE fate WHEN 'gone' THEN t WHEN 'changed' THEN t - INTERVAL 1 SECOND
                          ELSE valid_to_dttm END, '%Y-%m-%d %H:%M:%S') AS valid_to_dttm,
       deleted_flg OR fate = 'gone' AS deleted_flg,
       if(fate = 'gone', t, deleted_dttm) AS deleted_dttm, src_name
FROM compared
UNION ALL
SELECT employee_id, employee_name, sex_flg, age_num,
       if(employee_id IN (SELECT employee_id FROM compared), snapshot_dttm, to_timestamp(0)),
       '2999-12-31 11:00:00', false, NULL, 'oltp_src_system'
FROM snapshot
WHERE employee_id NOT IN (SELECT employee_id FROM compared WHERE fate = 'same')
