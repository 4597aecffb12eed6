-- The rebuilt snapshot by segment, with null and empty as one segment.
WITH batch AS (
    SELECT * FROM customer_batch WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY record_id DESC) = 1
),
loaded AS (
    SELECT DISTINCT b.*
    FROM batch b LEFT JOIN dim_customer_active d ON d.account_id = b.account_id
    WHERE d.account_id IS NULL OR coalesce(d.segment, '') <> coalesce(b.segment, '')
),
rebuilt AS (
    SELECT * FROM dim_customer_active WHERE account_id NOT IN (SELECT account_id FROM loaded)
    UNION ALL
    SELECT account_id, customer_name, city, segment, DATE '2026-02-28', DATE '9999-12-31', 'Y'
    FROM loaded
)
SELECT nullif(segment, '') AS segment, count(*) AS n_accounts,
       count(*) FILTER (effective_from = DATE '2026-02-28') AS n_loaded,
       min(effective_from) AS earliest_from
FROM rebuilt GROUP BY 1
