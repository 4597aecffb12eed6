-- Valid current postings by business date and the snapshot's segment.
WITH current_postings AS (
    SELECT * FROM postings
    QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY revision DESC) = 1
)
SELECT business_date, segment, count(*) AS n_postings,
       CAST(sum(amount_cents) AS BIGINT) AS amount_cents
FROM current_postings LEFT JOIN dim_customer_active USING (account_id)
WHERE account_id IS NOT NULL AND business_date IS NOT NULL AND amount_cents IS NOT NULL
GROUP BY business_date, segment
