-- February dates with current postings hold only those; all other dates keep every row.
WITH current_postings AS (
    SELECT * FROM postings
    QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY revision DESC) = 1
),
restated AS (
    SELECT * FROM current_postings
    WHERE business_date BETWEEN DATE '2026-02-01' AND DATE '2026-02-28'
),
stored AS (
    SELECT *, true AS replaced FROM restated
    UNION ALL
    SELECT *, false FROM postings ANTI JOIN restated USING (business_date)
)
SELECT business_date, replaced, count(*) AS n_rows,
       CAST(coalesce(sum(amount_cents), 0) AS BIGINT) AS amount_cents
FROM stored GROUP BY business_date, replaced
