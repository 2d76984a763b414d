SELECT status_id FROM status_dict_hist
WHERE valid_to_dttm = '2999-12-31 11:00:00' AND next_status_list = [status_id]
