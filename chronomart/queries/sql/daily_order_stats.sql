WITH counted AS (
  SELECT *, count(*) OVER (PARTITION BY day, status_id) AS id_votes,
         count(*) OVER (PARTITION BY day, status_name) AS name_votes
  FROM (
-- include: shared/dated_facts
  )
)
SELECT date_id, count(order_id) AS order_num, count(DISTINCT order_id) AS uniq_order_num,
       count(DISTINCT status_id) AS uniq_status_num,
       min(started) AS first_order_start_dttm, max(ended) AS last_order_end_dttm,
       first(status_id ORDER BY id_votes DESC, started, status_id) AS most_active_sts,
       first(status_name ORDER BY name_votes DESC, started, status_name) AS most_freq_sts_nm,
       first(start_band ORDER BY start_votes DESC, started) AS most_freq_start_int,
       first(end_band ORDER BY end_votes DESC, ended DESC) AS most_freq_end_int
FROM counted GROUP BY date_id
