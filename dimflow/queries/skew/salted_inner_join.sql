-- A plain inner join of the postings to the active dimension rows.
SELECT posting_id, revision, account_id, amount_cents, segment, effective_from
FROM postings JOIN dim_customer USING (account_id) WHERE is_active = 'Y'
