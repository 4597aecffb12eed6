-- Every customer after the upsert, with what happened to its row.
WITH batch AS (
    SELECT * FROM customer_batch WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY record_id DESC) = 1
)
SELECT b.account_id, b.customer_name, b.city, b.segment,
       CASE WHEN d.account_id IS NULL THEN 'inserted'
            WHEN d.customer_name IS DISTINCT FROM b.customer_name OR d.city IS DISTINCT FROM b.city
              OR d.segment IS DISTINCT FROM b.segment THEN 'updated'
            ELSE 'unchanged' END AS action
FROM batch b LEFT JOIN dim_customer_active d ON d.account_id = b.account_id
UNION ALL
SELECT account_id, customer_name, city, segment, 'kept'
FROM dim_customer_active WHERE account_id NOT IN (SELECT account_id FROM batch)
