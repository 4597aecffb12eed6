-- Each posting's highest revision.
WITH current_postings AS (
    SELECT * FROM postings
    QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY revision DESC) = 1
)
SELECT posting_id, revision, account_id, business_date, amount_cents, status FROM current_postings
