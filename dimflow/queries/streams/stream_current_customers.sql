-- The newest among each account's snapshot row and feed records.
WITH candidates AS (
    SELECT account_id, customer_name, city, segment, extract_date AS as_of_date, feed_id
    FROM customer_feed WHERE account_id IS NOT NULL
    UNION ALL
    SELECT account_id, customer_name, city, segment, effective_from, NULL FROM dim_customer_active
)
SELECT * FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY account_id ORDER BY as_of_date DESC, feed_id DESC NULLS LAST
) = 1
