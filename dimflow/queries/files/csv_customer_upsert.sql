-- The snapshot's customers with the name and city of their newest usable record.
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
),
newest AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY modified_at DESC, file_path DESC, customer_name DESC NULLS LAST,
                 city DESC NULLS LAST
    ) = 1
)
SELECT n.customer_id AS account_id, n.customer_name, n.city, d.segment,
       CASE WHEN d.account_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM newest n LEFT JOIN dim_customer_active d ON d.account_id = n.customer_id
UNION ALL
SELECT account_id, customer_name, city, segment, 'kept'
FROM dim_customer_active WHERE account_id NOT IN (SELECT customer_id FROM newest)
