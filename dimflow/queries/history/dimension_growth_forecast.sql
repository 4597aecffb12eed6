-- Each segment's least-squares line through 24 monthly sizes, extended by 12 months.
WITH months AS (
    SELECT n, CAST(DATE '2024-01-01' + to_months(CAST(n AS INTEGER)) AS DATE) AS month_start
    FROM range(1, 37) AS numbers(n)
),
sizes AS (
    SELECT segment, n, count(*) FILTER (effective_from <= last_day(month_start)) AS n_rows
    FROM dim_customer JOIN months ON n <= 24 GROUP BY segment, n
),
lines AS (
    SELECT segment, regr_slope(n_rows, n) AS slope, regr_intercept(n_rows, n) AS intercept
    FROM sizes GROUP BY segment
)
SELECT segment, month_start, slope AS rows_per_month, intercept + slope * n AS projected_rows
FROM lines JOIN months ON n > 24
