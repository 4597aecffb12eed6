-- The three-field records of the customer files whose id is empty or a number that fits 64 bits.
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
)
SELECT file_path[len('customers/') + 1:] AS relative_path,
       try_cast(regexp_extract(fields[1], '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT) AS customer_id,
       left(fields[2], 20) AS customer_name, fields[3] AS city
FROM records WHERE len(fields) = 3 AND (fields[1] IS NULL OR customer_id IS NOT NULL)
