SELECT *, (dday - quote_date)::INT AS age_days
FROM (
-- include: shared/carried_quotes
) WHERE dday >= '2025-01-01'
