-- Cumulative rows and estimated bytes by start month, against a limit of 10 MiB.
WITH monthly AS (
    SELECT CAST(date_trunc('month', effective_from) AS DATE) AS month_start, count(*) AS rows_added,
           sum(17 + strlen(concat(customer_name, city, segment))) AS bytes_added
    FROM dim_customer GROUP BY 1
),
cumulative AS (
    SELECT month_start, rows_added,
           CAST(sum(rows_added) OVER (ORDER BY month_start) AS BIGINT) AS total_rows,
           CAST(sum(bytes_added) OVER (ORDER BY month_start) AS BIGINT) AS total_bytes
    FROM monthly
)
SELECT *, total_bytes / 10485760 AS limit_share, total_bytes > 10485760 AS over_limit
FROM cumulative
