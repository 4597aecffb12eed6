-- A plain inner join of the postings to the snapshot.
SELECT posting_id, revision, account_id, amount_cents, customer_name, city, segment
FROM postings JOIN dim_customer_active USING (account_id)
