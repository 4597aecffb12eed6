-- The three-field records of the customer files whose id is a number.
WITH lines AS (
    SELECT file_path, modified_at,
           unnest(regexp_extract_all(file_text, '(?s)(?:"(?:[^"\\]|\\.)*"|[^"\r\n])+')[2:]) AS line
    FROM customer_files WHERE starts_with(file_path, 'customers/')
),
records AS (
    SELECT file_path, modified_at, list_transform(
        regexp_extract_all(line || ',', '(?s)("(?:[^"\\]|\\.)*"|[^",]*),', 1),
        lambda field: nullif(
            if(starts_with(field, '"'), regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g'), field),
            ''
        )
    ) AS fields
    FROM lines
),
usable AS (
    SELECT file_path, modified_at, TRY_CAST(trim(fields[1], ' ') AS BIGINT) AS customer_id,
           fields[2] AS customer_name, fields[3] AS city
    FROM records
    WHERE len(fields) = 3 AND regexp_full_match(fields[1], ' *[0-9]+ *') AND customer_id IS NOT NULL
)
SELECT file_path AS source_file, customer_id, customer_name, city FROM usable
