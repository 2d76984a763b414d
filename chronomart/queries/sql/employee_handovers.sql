SELECT from_employee_id, to_employee_id, count(*) AS handover_num,
       count(DISTINCT order_id) AS order_num,
       min(handed_dttm) AS first_dttm, max(handed_dttm) AS last_dttm
FROM (
-- include: shared/handovers
) GROUP BY ALL
