-- The selected files with their records counted by a regular expression.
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
SELECT f.file_path, strlen(f.file_text) AS size_bytes,
       count(*) FILTER (len(fields) = 3) AS n_records,
       count(*) FILTER (len(fields) <> 3) AS n_malformed
FROM customer_files f LEFT JOIN records r ON r.file_path = f.file_path
WHERE regexp_full_match(f.file_path, 'customers/zone=[^/]*/(.*/)?delta_[^/]*\.csv')
GROUP BY 1, 2
