-- A plain left join of the postings to the snapshot.
SELECT posting_id, revision, p.account_id, amount_cents, d.account_id IS NOT NULL AS matched,
       segment
FROM postings p LEFT JOIN dim_customer_active d ON d.account_id = p.account_id
