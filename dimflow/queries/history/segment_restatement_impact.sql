-- Current postings by the segment of their date and the snapshot's segment.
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
SELECT v.segment AS segment_then, s.segment AS segment_now, count(*) AS n_postings,
       count(DISTINCT p.account_id) AS n_accounts,
       CAST(coalesce(sum(amount_cents), 0) AS BIGINT) AS amount_cents
FROM current_postings p
LEFT JOIN versions v ON v.account_id = p.account_id AND v.business_date = p.business_date
LEFT JOIN dim_customer_active s ON s.account_id = p.account_id
GROUP BY 1, 2
