-- Each record with its unquoted fields, and the first thing that is wrong with it.
WITH split AS (
  SELECT *, regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
         [CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE nullif(raw, '') END
          FOR raw IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS field
  FROM csv_records
), typed AS (
  SELECT *,
         [x IS NULL OR (regexp_full_match(x, '[+-]?[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL)
          FOR x IN field] AS is_number,
         [x IS NULL OR (try_cast(x AS TIMESTAMPTZ) IS NOT NULL AND regexp_full_match(
            x, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-](0\d|1[0-7])(:[0-5]\d)?'))
          FOR x IN field] AS is_time,
         regexp_extract_all(field[3], '[^{},]+') AS items
  FROM split
)
SELECT file_name, record_no, feed, record_text, field, items,
       CASE WHEN NOT well_quoted THEN 'quoting'
            WHEN len(field) <> CASE feed WHEN 'status_dict' THEN 3 WHEN 'employee_dict' THEN 4
                                         ELSE 5 END THEN 'field count'
            WHEN feed = 'status_dict' THEN CASE
              WHEN NOT is_number[1] THEN 'bad status_id'
              WHEN NOT regexp_full_match(field[3], '\{(([+-]?\d+|NULL)(,([+-]?\d+|NULL))*)?\}')
                OR len([x FOR x IN items IF x <> 'NULL' AND try_cast(x AS BIGINT) IS NULL]) > 0
                THEN 'bad next_status_list' END
            WHEN feed = 'employee_dict' THEN CASE
              WHEN NOT is_number[1] THEN 'bad employee_id'
              WHEN field[3] NOT IN ('t', 'f') THEN 'bad sex_flg'
              WHEN NOT is_number[4] OR (field[4] IS NOT NULL AND try_cast(field[4] AS INT) IS NULL)
                THEN 'bad age_num' END
            WHEN NOT is_number[1] THEN 'bad order_id'
            WHEN NOT is_number[2] THEN if(feed = 'status_log', 'bad status_id', 'bad employee_id')
            WHEN NOT is_time[3] THEN 'bad create_dttm'
            WHEN length(field[4]) > 1 THEN 'bad operation_type'
            WHEN NOT is_time[5] THEN 'bad updated_dttm'
       END AS problem
FROM typed
