WITH days AS (
  SELECT *, unnest(generate_series(valid_from_dttm::DATE,
                                   least(valid_to_dttm::DATE, DATE '2025-01-31'),
                                   INTERVAL 1 DAY))::DATE AS d
  FROM status_hist WHERE order_id IS NOT NULL AND valid_from_dttm <= valid_to_dttm
)
SELECT strftime(d, '%Y%m%d')::INT AS date_id, count(DISTINCT order_id) AS order_num,
       count(DISTINCT order_id) FILTER (deleted_flg) AS deleted_num,
       count(DISTINCT order_id) FILTER (deleted_flg AND valid_from_dttm::DATE = d)
         AS newly_deleted_num,
       deleted_num / order_num AS deleted_share
FROM days GROUP BY d
