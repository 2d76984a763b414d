WITH records AS (
-- include: shared/csv_fields
)
SELECT feed, file_name, record_no, problem, record_text
FROM records
WHERE problem IS NOT NULL
QUALIFY record_no = min(record_no) OVER (PARTITION BY feed, file_name)
