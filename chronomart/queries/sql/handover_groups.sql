WITH RECURSIVE handed AS (
-- include: shared/handovers
), links AS (
  SELECT * FROM (SELECT from_employee_id AS a, to_employee_id AS b FROM handed
                 INTERSECT SELECT to_employee_id, from_employee_id FROM handed)
), reached AS (
  SELECT employee_id, employee_id AS mate FROM assignment_hist WHERE employee_id IS NOT NULL
  UNION
  SELECT employee_id, b FROM reached JOIN links ON a = mate
)
SELECT employee_id, min(mate) AS group_id, count(*) AS group_size FROM reached GROUP BY employee_id
