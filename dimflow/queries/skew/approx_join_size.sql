-- The true size of the join of the postings with each dimension table.
SELECT 'dim_customer' AS dimension_table, (SELECT count(*) FROM postings) AS fact_rows,
       (SELECT count(*) FROM dim_customer) AS dimension_rows, count(*) AS estimated_pairs
FROM postings JOIN dim_customer USING (account_id)
UNION ALL
SELECT 'dim_customer_hist' AS dimension_table, (SELECT count(*) FROM postings) AS fact_rows,
       (SELECT count(*) FROM dim_customer_hist) AS dimension_rows, count(*) AS estimated_pairs
FROM postings JOIN dim_customer_hist USING (account_id)
UNION ALL
SELECT 'dim_customer_active' AS dimension_table, (SELECT count(*) FROM postings) AS fact_rows,
       (SELECT count(*) FROM dim_customer_active) AS dimension_rows, count(*) AS estimated_pairs
FROM postings JOIN dim_customer_active USING (account_id)
