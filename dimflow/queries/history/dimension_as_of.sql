-- Each account's winning row on the reporting date, with the end date read as exclusive.
SELECT * FROM dim_customer
WHERE account_id IS NOT NULL
  AND effective_from <= DATE '2026-02-25' AND effective_to > DATE '2026-02-25'
QUALIFY row_number() OVER (
    PARTITION BY account_id
    ORDER BY effective_from DESC, effective_to DESC, segment DESC NULLS LAST,
             customer_name DESC NULLS LAST, city DESC NULLS LAST, is_active DESC
) = 1
