-- Accounts in the feed chained anew from their standing rows and feed records; others as they are.
WITH standing AS (
    SELECT * FROM dim_customer_hist
    QUALIFY row_number() OVER (PARTITION BY account_id, effective_from ORDER BY load_seq DESC) = 1
),
observations AS (
    SELECT account_id, customer_name, city, segment, extract_date, feed_id
    FROM customer_feed WHERE account_id IS NOT NULL
    UNION ALL
    SELECT account_id, customer_name, city, segment, effective_from, NULL
    FROM standing SEMI JOIN customer_feed USING (account_id)
),
daily AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (
        PARTITION BY account_id, extract_date ORDER BY feed_id DESC NULLS LAST
    ) = 1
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
UNION ALL
SELECT * EXCLUDE (load_seq) FROM standing ANTI JOIN customer_feed USING (account_id)
