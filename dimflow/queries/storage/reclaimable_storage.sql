-- Each table's bytes by whether they were replaced longer ago than a retention period.
WITH aged AS (
    SELECT table_name, size_bytes, DATE '2026-03-11' - CAST(removed_at AS DATE) AS age_days,
           unnest([1, 7, 30]) AS retention_days
    FROM table_files
)
SELECT table_name, retention_days, count(*) FILTER (age_days > retention_days) AS expired_files,
       CAST(sum(if(age_days > retention_days, size_bytes, 0)) AS BIGINT) AS expired_bytes,
       CAST(sum(if(age_days <= retention_days, size_bytes, 0)) AS BIGINT) AS retained_bytes,
       CAST(sum(if(age_days IS NULL, size_bytes, 0)) AS BIGINT) AS live_bytes
FROM aged GROUP BY table_name, retention_days
