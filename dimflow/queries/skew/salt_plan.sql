-- The accounts that outweigh one of 200 tasks, their slices and the cost of those.
WITH wanted AS (
    SELECT account_id, count(*) AS n_rows,
           ceil(count(*) / (SELECT ceil(count(*) / 200) FROM postings)) AS slices
    FROM postings WHERE account_id IS NOT NULL GROUP BY account_id
),
planned AS (
    SELECT *, CAST(least(slices, 16) AS INTEGER) AS n_salts FROM wanted WHERE slices > 1
)
SELECT account_id, n_rows, n_salts, slices > 16 AS capped,
       CAST(ceil(n_rows / n_salts) AS BIGINT) AS rows_per_salt,
       (n_salts - 1) * (SELECT count(*) FROM dim_customer d WHERE d.account_id = p.account_id)
           AS extra_dimension_rows
FROM planned p
