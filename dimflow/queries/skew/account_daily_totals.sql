-- Current postings per account and day, with a running total.
WITH current_postings AS (
    SELECT * FROM postings
    QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY revision DESC) = 1
),
daily AS (
    SELECT account_id, business_date, count(*) AS n_postings,
           CAST(coalesce(sum(amount_cents), 0) AS BIGINT) AS amount_cents
    FROM current_postings WHERE account_id IS NOT NULL AND business_date IS NOT NULL
    GROUP BY account_id, business_date
)
SELECT *, CAST(sum(amount_cents) OVER (PARTITION BY account_id ORDER BY business_date) AS BIGINT)
    AS running_cents
FROM daily
