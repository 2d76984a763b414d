SELECT date_id, order_id, status_id, deleted_flg, started AS valid_from_dttm,
       ended AS valid_to_dttm, status_name, employee_id, employee_name, sex_flg, age_num,
       bool_or(s_from::DATE < day) OVER (PARTITION BY day, order_id) AS is_ord_from_past,
       bool_or(s_to::DATE > day) OVER (PARTITION BY day, order_id) AS is_ord_from_feat
FROM (
-- include: shared/dated_facts
)
UNION ALL
SELECT NULL, order_id, status_id, deleted_flg, NULL, NULL, status_name, employee_id, employee_name,
       sex_flg, age_num, NULL, NULL
FROM (
-- include: shared/staffed_versions
) WHERE (s_from <= s_to AND s_from < '2025-02-01') IS NOT TRUE
