-- Every posting row with the winner among the versions that cover its date.
WITH versions AS (
    SELECT p.account_id, p.business_date, d.segment, d.effective_from
    FROM (SELECT DISTINCT account_id, business_date FROM postings) p
    JOIN dim_customer d
      ON d.account_id = p.account_id AND p.business_date BETWEEN d.effective_from AND d.effective_to
    QUALIFY row_number() OVER (
        PARTITION BY p.account_id, p.business_date
        ORDER BY effective_from DESC, effective_to DESC, segment DESC NULLS LAST
    ) = 1
)
SELECT posting_id, revision, account_id, business_date, amount_cents, segment, effective_from
FROM postings LEFT JOIN versions USING (account_id, business_date)
