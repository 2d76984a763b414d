WITH changes AS (
-- include: shared/status_changes
)
SELECT order_id, from_status_id, to_status_id, changed_dttm,
       if(EXISTS (FROM status_dict_hist
                  WHERE status_id = from_status_id
                    AND changed_dttm BETWEEN valid_from_dttm AND valid_to_dttm),
          'forbidden', 'no_rule') AS problem
FROM changes
WHERE NOT EXISTS (FROM status_dict_hist
                  WHERE status_id = from_status_id AND list_contains(next_status_list, to_status_id)
                    AND changed_dttm BETWEEN valid_from_dttm AND valid_to_dttm)
