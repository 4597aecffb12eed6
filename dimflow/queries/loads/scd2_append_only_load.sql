-- The closing rows and new versions that one load appends to the insert-only history.
WITH batch AS (
    SELECT * FROM customer_batch WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY record_id DESC) = 1
),
standing AS (
    SELECT * FROM dim_customer_hist
    QUALIFY row_number() OVER (PARTITION BY account_id, effective_from ORDER BY load_seq DESC) = 1
),
loaded AS (
    SELECT DISTINCT b.*
    FROM batch b LEFT JOIN standing d ON d.account_id = b.account_id AND d.is_active = 'Y'
    WHERE d.account_id IS NULL OR coalesce(d.segment, '') <> coalesce(b.segment, '')
),
appended AS (
    SELECT account_id, customer_name, city, segment, effective_from,
           DATE '2026-02-27' AS effective_to, 'N' AS is_active
    FROM standing
    WHERE is_active = 'Y' AND effective_from <> DATE '2026-02-28'
      AND account_id IN (SELECT account_id FROM loaded)
    UNION ALL
    SELECT account_id, customer_name, city, segment, DATE '2026-02-28', DATE '9999-12-31', 'Y'
    FROM loaded
)
SELECT *, (SELECT coalesce(max(load_seq), 0) + 1 FROM dim_customer_hist) AS load_seq FROM appended
