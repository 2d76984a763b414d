WITH RECURSIVE changes AS (
-- include: shared/status_changes
), allowed AS (
  SELECT status_id AS source, unnest(next_status_list) AS target
  FROM status_dict_hist WHERE valid_to_dttm = '2999-12-31 11:00:00'
), routes AS (
  SELECT source, target, 1 AS steps FROM allowed
  UNION
  SELECT r.source, a.target, steps + 1
  FROM routes r JOIN allowed a ON a.source = r.target
  WHERE steps <= (SELECT count(*) FROM status_dict_hist)
)
SELECT from_status_id, to_status_id, count(*) AS change_num,
       (SELECT min(steps) FROM routes WHERE source = from_status_id AND target = to_status_id)
         AS min_steps
FROM changes GROUP BY from_status_id, to_status_id
