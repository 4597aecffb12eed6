-- One version per change of city or segment for each system and account; ends are exclusive.
WITH daily AS (
    SELECT * FROM customer_feed WHERE account_id IS NOT NULL AND source_system IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source_system, account_id, extract_date ORDER BY feed_id DESC
    ) = 1
),
starts AS (
    SELECT * FROM daily
    WINDOW by_date AS (PARTITION BY source_system, account_id ORDER BY extract_date)
    QUALIFY row_number() OVER by_date = 1
        OR city IS DISTINCT FROM lag(city) OVER by_date
        OR segment IS DISTINCT FROM lag(segment) OVER by_date
)
SELECT source_system, account_id, city, segment, extract_date AS effective_from,
       coalesce(lead(extract_date) OVER by_start, DATE '9999-12-31') AS effective_to,
       CASE WHEN lead(extract_date) OVER by_start IS NULL THEN 'Y' ELSE 'N' END AS is_active
FROM starts WINDOW by_start AS (PARTITION BY source_system, account_id ORDER BY extract_date)
