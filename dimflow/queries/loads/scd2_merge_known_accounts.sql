-- The dimension with a new version for each changed account; unknown accounts are ignored.
WITH batch AS (
    SELECT * FROM customer_batch WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY record_id DESC) = 1
),
loaded AS (
    SELECT DISTINCT b.*
    FROM batch b JOIN dim_customer d ON d.account_id = b.account_id AND d.is_active = 'Y'
    WHERE coalesce(d.segment, '') <> coalesce(b.segment, '')
)
SELECT d.account_id, d.customer_name, d.city, d.segment, d.effective_from,
       CASE WHEN l.account_id IS NULL THEN d.effective_to ELSE DATE '2026-02-27' END
           AS effective_to,
       CASE WHEN l.account_id IS NULL THEN d.is_active ELSE 'N' END AS is_active
FROM dim_customer d LEFT JOIN loaded l ON l.account_id = d.account_id AND d.is_active = 'Y'
UNION ALL
SELECT account_id, customer_name, city, segment, DATE '2026-02-28', DATE '9999-12-31', 'Y'
FROM loaded
