-- Each account's newest feed record and its number of distinct records.
SELECT account_id, feed_id, customer_name, city, segment, extract_date,
       count(*) OVER (PARTITION BY account_id) AS n_records
FROM (SELECT DISTINCT * FROM customer_feed WHERE account_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY extract_date DESC, feed_id DESC) = 1
