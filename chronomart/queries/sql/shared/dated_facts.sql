WITH staffed AS (
-- include: shared/staffed_versions
), days AS (
  SELECT *, unnest(generate_series(s_from::DATE, least(s_to::DATE, DATE '2025-01-31'),
                                   INTERVAL 1 DAY))::DATE AS day
  FROM staffed WHERE s_from <= s_to
), facts AS (
  SELECT *, strftime(day, '%Y%m%d')::INT AS date_id,
         CASE WHEN s_from::DATE = day THEN s_from END AS started,
         CASE WHEN s_to::DATE = day THEN s_to END AS ended
  FROM days
)
SELECT *,
       CASE WHEN hour(started) < 5 THEN 'night' WHEN hour(started) < 10 THEN 'morning'
            WHEN hour(started) < 17 THEN 'afternoon' WHEN hour(started) < 24 THEN 'evening'
       END AS start_band,
       CASE WHEN hour(ended) < 5 THEN 'night' WHEN hour(ended) < 10 THEN 'morning'
            WHEN hour(ended) < 17 THEN 'afternoon' WHEN hour(ended) < 24 THEN 'evening'
       END AS end_band,
       count(start_band) OVER (PARTITION BY day, start_band) AS start_votes,
       count(end_band) OVER (PARTITION BY day, end_band) AS end_votes
FROM facts
