-- The current postings before March against those at the end, per business date.
WITH current_postings AS (
    SELECT * FROM postings
    QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY revision DESC) = 1
),
settled AS (
    SELECT * FROM postings WHERE received_at < TIMESTAMP '2026-03-01'
    QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY revision DESC) = 1
),
marked AS (
    SELECT 'final' AS role, * FROM current_postings
    UNION ALL
    SELECT 'added', * FROM current_postings ANTI JOIN settled USING (posting_id, revision)
    UNION ALL
    SELECT 'removed', * FROM settled ANTI JOIN current_postings USING (posting_id, revision)
)
SELECT business_date, count(*) FILTER (role = 'added') AS n_added,
       count(*) FILTER (role = 'removed') AS n_removed,
       count(*) FILTER (role = 'final') AS n_postings,
       CAST(coalesce(sum(amount_cents) FILTER (role = 'final'), 0) AS BIGINT) AS amount_cents
FROM marked GROUP BY business_date
