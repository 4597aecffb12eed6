-- Every dimension row, and whether it is expired, inactive and without a posting in its range.
SELECT d.*,
       CASE WHEN effective_to < DATE '2026-02-01' AND is_active <> 'Y' AND NOT EXISTS (
           SELECT 1 FROM postings p
           WHERE p.account_id = d.account_id AND business_date BETWEEN effective_from AND effective_to
       ) THEN 'archive' ELSE 'dimension' END AS stored_in
FROM dim_customer d
