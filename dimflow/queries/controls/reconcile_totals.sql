-- Counts and sums of both sides per business date and upstream system.
WITH current_postings AS (
    SELECT * FROM postings
    QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY revision DESC) = 1
),
sides AS (
    SELECT true AS is_posting, business_date, source_system, amount_cents FROM current_postings
    UNION ALL
    SELECT false, business_date, source_system, amount_cents FROM ledger_entries
)
SELECT business_date, source_system, count(*) FILTER (is_posting) AS n_postings,
       CAST(coalesce(sum(amount_cents) FILTER (is_posting), 0) AS BIGINT) AS posting_cents,
       count(*) FILTER (NOT is_posting) AS n_entries,
       CAST(coalesce(sum(amount_cents) FILTER (NOT is_posting), 0) AS BIGINT) AS ledger_cents,
       posting_cents - ledger_cents AS difference_cents,
       n_postings = n_entries AND difference_cents = 0 AS balanced
FROM sides GROUP BY business_date, source_system
