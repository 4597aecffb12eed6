-- Current postings by segment, by city and by product.
WITH current_postings AS (
    SELECT * FROM postings
    QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY revision DESC) = 1
),
enriched AS (SELECT * FROM current_postings LEFT JOIN dim_customer_active USING (account_id)),
labelled AS (
    SELECT 'segment' AS report, segment AS group_value, account_id, amount_cents FROM enriched
    UNION ALL
    SELECT 'city', city, account_id, amount_cents FROM enriched
    UNION ALL
    SELECT 'product', product, account_id, amount_cents FROM enriched
)
SELECT report, group_value, count(*) AS n_postings, count(DISTINCT account_id) AS n_accounts,
       CAST(coalesce(sum(amount_cents), 0) AS BIGINT) AS amount_cents
FROM labelled GROUP BY report, group_value
