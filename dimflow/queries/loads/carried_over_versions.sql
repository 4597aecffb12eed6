-- The active rows of all accounts that the batch does not change.
WITH batch AS (
    SELECT * FROM customer_batch WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY record_id DESC) = 1
),
changed AS (
    SELECT DISTINCT b.*
    FROM batch b JOIN dim_customer d ON d.account_id = b.account_id AND d.is_active = 'Y'
    WHERE coalesce(d.segment, '') <> coalesce(b.segment, '')
)
SELECT * FROM dim_customer ANTI JOIN changed USING (account_id) WHERE is_active = 'Y'
