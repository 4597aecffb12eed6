-- The row of the latest load for each account and start date.
WITH standing AS (
    SELECT * FROM dim_customer_hist
    QUALIFY row_number() OVER (PARTITION BY account_id, effective_from ORDER BY load_seq DESC) = 1
)
SELECT * FROM standing
