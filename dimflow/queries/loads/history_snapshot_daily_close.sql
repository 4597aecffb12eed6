-- All posting rows by segment, once from the rebuilt snapshot and once from the extended history.
WITH batch AS (
    SELECT * FROM customer_batch WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY record_id DESC) = 1
),
loaded AS (
    SELECT DISTINCT b.*
    FROM batch b LEFT JOIN dim_customer_active d ON d.account_id = b.account_id
    WHERE d.account_id IS NULL OR coalesce(d.segment, '') <> coalesce(b.segment, '')
),
rebuilt AS (
    SELECT * FROM dim_customer_active WHERE account_id NOT IN (SELECT account_id FROM loaded)
    UNION ALL
    SELECT account_id, customer_name, city, segment, DATE '2026-02-28', DATE '9999-12-31', 'Y'
    FROM loaded
),
history AS (
    SELECT account_id, segment FROM loaded
    UNION ALL
    SELECT account_id, segment FROM dim_customer_hist
    WHERE effective_from <= DATE '2026-02-28' AND DATE '2026-02-28' < effective_to
      AND account_id NOT IN (SELECT account_id FROM loaded)
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY effective_from DESC, load_seq DESC
    ) = 1
),
labelled AS (
    SELECT 'snapshot' AS basis, segment, amount_cents
    FROM postings LEFT JOIN rebuilt USING (account_id)
    UNION ALL
    SELECT 'history', segment, amount_cents FROM postings LEFT JOIN history USING (account_id)
)
SELECT basis, segment, count(*) AS n_rows,
       CAST(coalesce(sum(amount_cents), 0) AS BIGINT) AS amount_cents
FROM labelled GROUP BY basis, segment
