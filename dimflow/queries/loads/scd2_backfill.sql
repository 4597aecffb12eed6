-- One version per change of segment among each account's last records of the day.
WITH daily AS (
    SELECT * FROM customer_feed WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, extract_date ORDER BY feed_id DESC) = 1
),
starts AS (
    SELECT * FROM daily
    QUALIFY coalesce(segment, '') IS DISTINCT FROM
        lag(coalesce(segment, '')) OVER (PARTITION BY account_id ORDER BY extract_date)
)
SELECT account_id, customer_name, city, segment, extract_date AS effective_from,
       coalesce(lead(extract_date) OVER by_date - 1, DATE '9999-12-31') AS effective_to,
       CASE WHEN lead(extract_date) OVER by_date IS NULL THEN 'Y' ELSE 'N' END AS is_active
FROM starts WINDOW by_date AS (PARTITION BY account_id ORDER BY extract_date)
