-- For each version that the faulty load wrote before its account resumed: the row before it, or
-- that load's own row voided.
WITH log AS (SELECT DISTINCT * FROM dim_customer_hist),
loads AS (
    SELECT min(load_seq) FILTER (effective_from >= DATE '2026-01-31') AS faulty,
           max(load_seq) + 1 AS next
    FROM log
),
written AS (
    SELECT w.*, next,
           (SELECT min(l.effective_from) FROM log l
            WHERE l.account_id = w.account_id AND l.is_active = 'Y' AND l.load_seq > faulty) AS resumes,
           (SELECT max(l.load_seq) FROM log l
            WHERE l.account_id = w.account_id AND l.effective_from = w.effective_from
              AND l.load_seq < faulty) AS previous
    FROM log w JOIN loads ON w.load_seq = faulty
)
SELECT r.account_id, r.customer_name, r.city, r.segment, r.effective_from,
       CASE WHEN previous IS NULL THEN r.effective_from - 1
            WHEN r.effective_to >= resumes THEN resumes - 1
            ELSE r.effective_to END AS effective_to,
       CASE WHEN previous IS NULL OR r.effective_to >= resumes THEN 'N'
            ELSE r.is_active END AS is_active,
       next AS load_seq
FROM written w JOIN log r
  ON r.account_id = w.account_id AND r.effective_from = w.effective_from
 AND r.load_seq = coalesce(previous, w.load_seq)
WHERE resumes IS NULL OR w.effective_from < resumes
