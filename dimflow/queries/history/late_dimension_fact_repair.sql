-- Each current posting of a feed account, with its segment by a range lookup in the log and by the
-- latest observation, where the two differ.
WITH standing AS (
    SELECT * FROM dim_customer_hist
    QUALIFY row_number() OVER (PARTITION BY account_id, effective_from ORDER BY load_seq DESC) = 1
),
observations AS (
    SELECT account_id, effective_from AS day, NULL AS feed_id, segment FROM standing
    UNION ALL
    SELECT account_id, extract_date, feed_id, segment FROM customer_feed
),
current AS (
    SELECT * FROM postings QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY revision DESC) = 1
),
compared AS (
    SELECT posting_id, account_id, business_date, amount_cents,
           (SELECT nullif(segment, '') FROM standing s
            WHERE s.account_id = p.account_id AND business_date BETWEEN effective_from AND effective_to
            ORDER BY effective_from DESC LIMIT 1) AS old_segment,
           (SELECT nullif(segment, '') FROM observations o
            WHERE o.account_id = p.account_id AND day <= business_date
            ORDER BY day DESC, feed_id DESC NULLS LAST LIMIT 1) AS new_segment
    FROM current p WHERE account_id IN (SELECT account_id FROM customer_feed)
)
SELECT * FROM compared WHERE old_segment IS DISTINCT FROM new_segment
