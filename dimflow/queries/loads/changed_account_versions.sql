-- Open versions for batch accounts that have an active row with another segment.
WITH batch AS (
    SELECT * FROM customer_batch WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY record_id DESC) = 1
),
changed AS (
    SELECT DISTINCT b.*
    FROM batch b JOIN dim_customer d ON d.account_id = b.account_id AND d.is_active = 'Y'
    WHERE coalesce(d.segment, '') <> coalesce(b.segment, '')
)
SELECT account_id, customer_name, city, segment, DATE '2026-02-28' AS effective_from,
       DATE '9999-12-31' AS effective_to, 'Y' AS is_active
FROM changed
