-- Every posting row with its account's winning row on the reporting date.
WITH versions AS (
    SELECT * FROM dim_customer_hist
    WHERE effective_from <= DATE '2026-02-25' AND effective_to > DATE '2026-02-25'
    QUALIFY row_number() OVER (
        PARTITION BY account_id
        ORDER BY effective_from DESC, load_seq DESC
    ) = 1
)
SELECT posting_id, revision, account_id, amount_cents, segment, effective_from, load_seq
FROM postings LEFT JOIN versions USING (account_id)
