-- Each distinct batch record against its account's active rows.
WITH records AS (SELECT DISTINCT record_id, account_id, segment FROM customer_batch)
SELECT b.record_id, b.account_id, b.segment, count(d.account_id) AS n_active_rows,
       CASE WHEN b.account_id IS NULL THEN 'no_key'
            WHEN count(d.account_id) = 0 THEN 'new'
            WHEN bool_or(coalesce(d.segment, '') <> coalesce(b.segment, '')) THEN 'changed'
            ELSE 'unchanged' END AS change_type
FROM records b LEFT JOIN dim_customer d ON d.account_id = b.account_id AND d.is_active = 'Y'
GROUP BY b.record_id, b.account_id, b.segment
