-- The dimension after merging the batch and then the feed, one after the other.
WITH batch AS (
    SELECT * FROM customer_batch WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY record_id DESC) = 1
),
batches AS (
    SELECT account_id, customer_name, city, segment, DATE '2026-02-28' AS load_day FROM batch
    UNION ALL
    SELECT account_id, customer_name, city, segment,
           (SELECT greatest(CAST(max(received_at) AS DATE), DATE '2026-03-01') FROM customer_feed)
    FROM customer_feed WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY extract_date DESC, feed_id DESC) = 1
),
first_changes AS (
    SELECT b.account_id, b.load_day
    FROM batches b LEFT JOIN dim_customer d ON d.account_id = b.account_id AND d.is_active = 'Y'
    WHERE d.account_id IS NULL OR coalesce(d.segment, '') <> coalesce(b.segment, '')
),
compared AS (
    SELECT *, lag(coalesce(segment, '')) OVER (PARTITION BY account_id ORDER BY load_day) AS prior
    FROM batches
),
loaded AS (
    SELECT *, lead(load_day) OVER (PARTITION BY account_id ORDER BY load_day) AS next_day
    FROM compared c
    WHERE prior <> coalesce(segment, '') OR (prior IS NULL AND EXISTS (
        SELECT 1 FROM first_changes f WHERE f.account_id = c.account_id AND f.load_day = c.load_day
    ))
),
first_loads AS (SELECT account_id, min(load_day) AS load_day FROM loaded GROUP BY account_id)
SELECT d.account_id, d.customer_name, d.city, d.segment, d.effective_from,
       coalesce(l.load_day - 1, d.effective_to) AS effective_to,
       CASE WHEN l.account_id IS NULL THEN d.is_active ELSE 'N' END AS is_active
FROM dim_customer d LEFT JOIN first_loads l ON l.account_id = d.account_id AND d.is_active = 'Y'
UNION ALL
SELECT account_id, customer_name, city, segment, load_day,
       coalesce(next_day - 1, DATE '9999-12-31'), CASE WHEN next_day IS NULL THEN 'Y' ELSE 'N' END
FROM loaded
