-- Active rows that differ from their batch record, and those that no longer do once joined into
-- one text.
WITH batch AS (
    SELECT * FROM customer_batch WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY record_id DESC) = 1
),
compared AS (
    SELECT concat_ws(',',
               CASE WHEN d.customer_name IS DISTINCT FROM b.customer_name THEN 'customer_name' END,
               CASE WHEN d.city IS DISTINCT FROM b.city THEN 'city' END,
               CASE WHEN d.segment IS DISTINCT FROM b.segment THEN 'segment' END
           ) AS changed_columns,
           concat_ws('||', d.customer_name, d.city, d.segment)
               = concat_ws('||', b.customer_name, b.city, b.segment) AS is_hidden
    FROM dim_customer d JOIN batch b ON b.account_id = d.account_id AND d.is_active = 'Y'
)
SELECT changed_columns, count(*) AS n_changed, count(*) FILTER (is_hidden) AS n_hidden
FROM compared WHERE changed_columns <> '' GROUP BY changed_columns
