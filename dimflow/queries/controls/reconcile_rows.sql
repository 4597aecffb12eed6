-- Current postings paired with their ledger entries, keeping the ids that do not agree.
WITH current_postings AS (
    SELECT * FROM postings
    QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY revision DESC) = 1
),
paired AS (
    SELECT coalesce(p.posting_id, e.posting_id) AS posting_id, count(p.posting_id) AS n_postings,
           count(e.entry_id) AS n_entries, max(p.amount_cents) AS posting_cents,
           CAST(sum(e.amount_cents) AS BIGINT) AS ledger_cents,
           max(concat_ws(',',
               CASE WHEN p.account_id IS DISTINCT FROM e.account_id THEN 'account_id' END,
               CASE WHEN p.amount_cents IS DISTINCT FROM e.amount_cents THEN 'amount_cents' END,
               CASE WHEN p.business_date IS DISTINCT FROM e.business_date THEN 'business_date' END
           )) AS differences
    FROM current_postings p
    FULL JOIN (SELECT * FROM ledger_entries WHERE posting_id IS NOT NULL) e
      ON e.posting_id = p.posting_id
    GROUP BY 1
)
SELECT posting_id,
       CASE WHEN n_entries = 0 THEN 'missing' WHEN n_postings = 0 THEN 'extra'
            WHEN n_entries > 1 THEN 'duplicated' WHEN differences <> '' THEN 'different' END
           AS break_type,
       n_entries, posting_cents, ledger_cents,
       CASE WHEN break_type = 'different' THEN differences END AS differing
FROM paired WHERE break_type IS NOT NULL
