-- The active rows of changed accounts, closed on the day before the load.
WITH batch AS (
    SELECT * FROM customer_batch WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY record_id DESC) = 1
),
changed AS (
    SELECT DISTINCT b.*
    FROM batch b JOIN dim_customer d ON d.account_id = b.account_id AND d.is_active = 'Y'
    WHERE coalesce(d.segment, '') <> coalesce(b.segment, '')
)
SELECT * REPLACE (DATE '2026-02-27' AS effective_to, 'N' AS is_active)
FROM (SELECT * FROM dim_customer WHERE is_active = 'Y') d SEMI JOIN changed USING (account_id)
