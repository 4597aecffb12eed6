-- The controls of each business date, and whether all of them pass.
WITH current_postings AS (
    SELECT * FROM postings
    QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY revision DESC) = 1
),
sides AS (
    SELECT true AS is_posting, business_date, source_system, amount_cents FROM current_postings
    UNION ALL
    SELECT false, business_date, source_system, amount_cents FROM ledger_entries
),
days AS (
    SELECT business_date, count(*) FILTER (is_posting) AS n_postings,
           count(*) FILTER (NOT is_posting) AS n_entries,
           count(*) FILTER (is_posting AND amount_cents IS NULL) AS n_unpriced,
           CAST(coalesce(sum(if(is_posting, amount_cents, -amount_cents)), 0) AS BIGINT)
               AS difference_cents,
           business_date IN (
               SELECT business_date FROM load_runs
               WHERE job_name = 'ingest' AND status = 'SUCCEEDED'
           ) AS loaded
    FROM sides WHERE business_date IS NOT NULL GROUP BY business_date
)
SELECT *, loaded AND n_postings = n_entries AND n_unpriced = 0 AND difference_cents = 0 AS released
FROM days
