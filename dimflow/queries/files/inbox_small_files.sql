-- The archived files per folder; small is below 128 MiB and the target is 512 MiB.
WITH sized AS (
    SELECT regexp_replace(file_path, '/?[^/]*$', '') AS folder, strlen(file_text) AS size_bytes
    FROM customer_files
)
SELECT folder, count(*) AS n_files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       count(*) FILTER (size_bytes < 134217728) AS n_small,
       CAST(sum(if(size_bytes < 134217728, size_bytes, 0)) AS BIGINT) AS small_bytes,
       CAST(greatest(ceil(sum(size_bytes) / 536870912), 1) AS BIGINT) AS ideal_files,
       n_small >= 10 AS needs_compaction
FROM sized GROUP BY folder
