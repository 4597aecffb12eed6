-- Changed accounts in each live dimension file's key range, by a range join.
WITH batch AS (
    SELECT * FROM customer_batch WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY record_id DESC) = 1
),
changed AS (
    SELECT DISTINCT b.*
    FROM batch b JOIN dim_customer d ON d.account_id = b.account_id AND d.is_active = 'Y'
    WHERE coalesce(d.segment, '') <> coalesce(b.segment, '')
)
SELECT file_id, count(account_id) AS n_changed, if(n_changed > 0, size_bytes, 0) AS rewrite_bytes,
       size_bytes / nullif(n_changed, 0) AS bytes_per_change
FROM (SELECT * FROM table_files WHERE table_name = 'dim_customer' AND removed_at IS NULL)
LEFT JOIN changed
  ON account_id >= coalesce(min_account_id, -9223372036854775808)
 AND account_id <= coalesce(max_account_id, 9223372036854775807)
GROUP BY file_id, size_bytes
