-- Current postings by the segment of their date, in the dimension with the batch applied.
WITH batch AS (
    SELECT * FROM customer_batch WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY record_id DESC) = 1
),
loaded AS (
    SELECT DISTINCT b.*
    FROM batch b LEFT JOIN dim_customer d ON d.account_id = b.account_id AND d.is_active = 'Y'
    WHERE d.account_id IS NULL OR coalesce(d.segment, '') <> coalesce(b.segment, '')
),
merged AS (
    SELECT d.account_id, d.segment, d.effective_from,
           CASE WHEN l.account_id IS NULL THEN d.effective_to ELSE DATE '2026-02-27' END
               AS effective_to
    FROM dim_customer d LEFT JOIN loaded l ON l.account_id = d.account_id AND d.is_active = 'Y'
    UNION ALL
    SELECT account_id, segment, DATE '2026-02-28', DATE '9999-12-31' FROM loaded
),
versions AS (
    SELECT p.account_id, p.business_date, d.segment, d.effective_from
    FROM (SELECT DISTINCT account_id, business_date FROM postings) p
    JOIN merged d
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
SELECT effective_from IS NOT NULL AS has_version, segment, count(*) AS n_postings,
       CAST(coalesce(sum(amount_cents), 0) AS BIGINT) AS amount_cents
FROM current_postings LEFT JOIN versions USING (account_id, business_date)
GROUP BY 1, 2
