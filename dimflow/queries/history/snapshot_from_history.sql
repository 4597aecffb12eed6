-- Each account's latest standing active row of the log.
WITH standing AS (
    SELECT * FROM dim_customer_hist
    QUALIFY row_number() OVER (PARTITION BY account_id, effective_from ORDER BY load_seq DESC) = 1
)
SELECT * EXCLUDE (load_seq) FROM standing WHERE is_active = 'Y'
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY effective_from DESC) = 1
