-- Additions and removals per table and day, and their running totals.
WITH file_events AS (
    SELECT table_name, CAST(added_at AS DATE) AS activity_date, 1 AS step, size_bytes
    FROM table_files
    UNION ALL
    SELECT table_name, CAST(removed_at AS DATE), -1, size_bytes
    FROM table_files WHERE removed_at IS NOT NULL
)
SELECT table_name, activity_date, count(*) FILTER (step = 1) AS files_added,
       count(*) FILTER (step = -1) AS files_removed,
       CAST(sum(sum(step)) OVER so_far AS BIGINT) AS live_files,
       CAST(sum(sum(step * size_bytes)) OVER so_far AS BIGINT) AS live_bytes,
       CAST(sum(sum(if(step = -1, size_bytes, 0))) OVER so_far AS BIGINT) AS retained_bytes
FROM file_events GROUP BY table_name, activity_date
WINDOW so_far AS (PARTITION BY table_name ORDER BY activity_date)
