-- Posting rows per date by the number of dimension rows that a range join gives them.
WITH facts AS (
    SELECT account_id, business_date, count(*) AS n FROM postings GROUP BY account_id, business_date
),
covered AS (
    SELECT f.account_id, f.business_date, f.n, count(d.account_id) AS versions,
           count(*) FILTER (business_date BETWEEN effective_from AND effective_to) AS covering,
           count(*) FILTER (effective_from <= business_date AND business_date < effective_to)
               AS outlasting
    FROM facts f LEFT JOIN dim_customer d ON d.account_id = f.account_id
    GROUP BY f.account_id, f.business_date, f.n
)
SELECT business_date, CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(sum(if(account_id IS NULL, n, 0)) AS BIGINT) AS n_no_key,
       CAST(sum(if(account_id IS NOT NULL AND versions = 0, n, 0)) AS BIGINT) AS n_unknown,
       CAST(sum(if(versions > 0 AND covering = 0, n, 0)) AS BIGINT) AS n_uncovered,
       CAST(sum(if(covering = 1, n, 0)) AS BIGINT) AS n_single,
       CAST(sum(if(covering > 1, n, 0)) AS BIGINT) AS n_multiple,
       CAST(sum(if(covering > 0 AND outlasting = 0, n, 0)) AS BIGINT) AS n_last_day
FROM covered GROUP BY business_date
