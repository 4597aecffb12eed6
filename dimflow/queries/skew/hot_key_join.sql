-- A plain left join of the postings to the snapshot, with each account's number of slices.
WITH wanted AS (
    SELECT account_id, count(*) AS n_rows,
           ceil(count(*) / (SELECT ceil(count(*) / 200) FROM postings)) AS slices
    FROM postings WHERE account_id IS NOT NULL GROUP BY account_id
)
SELECT posting_id, revision, account_id, amount_cents,
       CAST(least(coalesce(slices, 1), 16) AS INTEGER) AS n_salts, city, segment
FROM postings LEFT JOIN wanted USING (account_id) LEFT JOIN dim_customer_active USING (account_id)
