-- All posting rows by business line and segment.
SELECT business_line, segment, count(*) AS n_rows, count(DISTINCT account_id) AS n_accounts,
       CAST(coalesce(sum(amount_cents), 0) AS BIGINT) AS amount_cents
FROM postings
LEFT JOIN dim_customer_active USING (account_id)
LEFT JOIN source_systems USING (source_system)
GROUP BY business_line, segment
