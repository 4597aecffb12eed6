-- Each business date's rows and top account, against the median date.
WITH sizes AS (
    SELECT business_date, count(*) AS n_rows, median(count(*)) OVER () AS typical
    FROM postings GROUP BY business_date
),
tops AS (
    SELECT business_date, account_id, count(*) AS n
    FROM postings WHERE account_id IS NOT NULL GROUP BY business_date, account_id
    QUALIFY row_number() OVER (PARTITION BY business_date ORDER BY count(*) DESC, account_id) = 1
)
SELECT s.business_date, n_rows, account_id AS top_account_id, coalesce(n, 0) AS top_rows,
       n_rows / typical AS ratio_to_median,
       CASE WHEN n_rows <= 5 * typical THEN 'even'
            WHEN 3 * n > n_rows THEN 'key_skew'
            ELSE 'partition_skew' END AS diagnosis
FROM sizes s LEFT JOIN tops t ON t.business_date IS NOT DISTINCT FROM s.business_date
