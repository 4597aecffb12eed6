-- Open versions for batch accounts that have no active row.
WITH batch AS (
    SELECT * FROM customer_batch WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY record_id DESC) = 1
)
SELECT account_id, customer_name, city, segment, DATE '2026-02-28' AS effective_from,
       DATE '9999-12-31' AS effective_to, 'Y' AS is_active
FROM batch ANTI JOIN (SELECT * FROM dim_customer WHERE is_active = 'Y') d USING (account_id)
