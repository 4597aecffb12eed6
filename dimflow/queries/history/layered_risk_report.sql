-- Valid current postings by business date and the segment of that date.
WITH versions AS (
    SELECT p.account_id, p.business_date, d.segment, d.effective_from
    FROM (SELECT DISTINCT account_id, business_date FROM postings) p
    JOIN dim_customer d
      ON d.account_id = p.account_id AND p.business_date BETWEEN d.effective_from AND d.effective_to
    QUALIFY row_number() OVER (
        PARTITION BY p.account_id, p.business_date
        ORDER BY effective_from DESC, effective_to DESC, segment DESC NULLS LAST
    ) = 1
),
current_postings AS (
    SELECT * FROM postings
    QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY revision DESC) = 1
)
SELECT business_date, segment, count(*) AS n_postings, count(DISTINCT account_id) AS n_accounts,
       count(*) FILTER (effective_from IS NULL) AS n_unversioned,
       CAST(sum(amount_cents) AS BIGINT) AS amount_cents
FROM current_postings LEFT JOIN versions USING (account_id, business_date)
WHERE account_id IS NOT NULL AND business_date IS NOT NULL AND amount_cents IS NOT NULL
GROUP BY business_date, segment
