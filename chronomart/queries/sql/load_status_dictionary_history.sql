WITH records AS (
-- include: shared/csv_fields
), snapshot AS (
  SELECT DISTINCT try_cast(field[1] AS BIGINT) AS status_id, field[2] AS status_name,
         [try_cast(x AS BIGINT) FOR x IN items] AS next_status_list, problem
  FROM records WHERE feed = 'status_dict'
), taken AS (
  SELECT CASE WHEN count(problem) = 0 AND count(DISTINCT status_id) = count(*)
              THEN TIMESTAMPTZ '2025-04-30 23:00:00' END AS t
  FROM snapshot
), compared AS (
  SELECT h.*, t,
         CASE WHEN t IS NULL OR h.valid_to_dttm <> '2999-12-31 11:00:00' THEN 'past'
              WHEN s.status_id IS NULL THEN 'gone'
              WHEN s.status_name IS DISTINCT FROM h.status_name THEN 'changed'
              ELSE 'same'
         END AS fate
  FROM taken, status_dict_hist h LEFT JOIN snapshot s ON s.status_id = h.status_id
)
SELECT status_id, status_name, next_status_list, valid_from_dttm,
       strftime(CASE fate WHEN 'gone' THEN t WHEN 'changed' THEN t - INTERVAL 1 SECOND
                          ELSE valid_to_dttm END, '%Y-%m-%d %H:%M:%S') AS valid_to_dttm,
       deleted_flg OR fate = 'gone' AS deleted_flg,
       if(fate = 'gone', t, deleted_dttm) AS deleted_dttm, src_name
FROM compared
UNION ALL
SELECT status_id, status_name, next_status_list,
       if(status_id IN (SELECT status_id FROM compared), t, to_timestamp(0)),
       '2999-12-31 11:00:00', false, NULL, 'oltp_src_system'
FROM taken, snapshot
WHERE t IS NOT NULL AND status_id NOT IN (SELECT status_id FROM compared WHERE fate = 'same')
