-- The dimension with the batch's names and cities on its active rows.
WITH batch AS (
    SELECT * FROM customer_batch WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY record_id DESC) = 1
)
SELECT d.account_id,
       CASE WHEN b.account_id IS NULL THEN d.customer_name ELSE b.customer_name END
           AS customer_name,
       CASE WHEN b.account_id IS NULL THEN d.city ELSE b.city END AS city,
       d.segment, d.effective_from, d.effective_to, d.is_active
FROM dim_customer d LEFT JOIN batch b ON b.account_id = d.account_id AND d.is_active = 'Y'
