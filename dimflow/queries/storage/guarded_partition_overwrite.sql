-- The outcome of the three requests, worked out from each date's totals.
WITH days AS (
    SELECT count(*) AS all_rows, coalesce(sum(amount_cents), 0) AS all_cents,
           count(*) FILTER (status = 'BOOKED') AS booked_rows,
           coalesce(sum(amount_cents) FILTER (status = 'BOOKED'), 0) AS booked_cents,
           booked_rows > 0 AS in_second,
           in_second AND coalesce(business_date = last_day(business_date), false) AS in_first
    FROM postings GROUP BY business_date
),
requests AS (
    SELECT *, 4 * n_first <= n_days AS first_written, 4 * n_second <= n_days AS second_written
    FROM (
        SELECT *, count(*) OVER () AS n_days, count(*) FILTER (in_first) OVER () AS n_first,
               count(*) FILTER (in_second) OVER () AS n_second
        FROM days
    )
),
states AS (
    SELECT 'month_end' AS request, if(first_written, 'written', 'refused_too_many') AS outcome,
           n_first AS n_partitions, first_written AND in_first AS replaced, *
    FROM requests
    UNION ALL
    SELECT 'all_booked', if(second_written, 'written', 'refused_too_many'), n_second,
           (first_written AND in_first) OR (second_written AND in_second), *
    FROM requests
    UNION ALL
    SELECT 'flat_target', 'refused_unpartitioned', n_first, false, * FROM requests
)
SELECT request, outcome, n_partitions,
       CAST(sum(if(replaced, booked_rows, all_rows)) AS BIGINT) AS rows_after,
       CAST(sum(if(replaced, booked_cents, all_cents)) AS BIGINT) AS amount_cents_after
FROM states GROUP BY request, outcome, n_partitions
