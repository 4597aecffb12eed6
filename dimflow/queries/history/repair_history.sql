-- One row per account and start date, without repeated segments, chained anew.
WITH daily AS (
    SELECT account_id, customer_name, city, segment, effective_from AS start_date
    FROM dim_customer WHERE account_id IS NOT NULL AND effective_from <= effective_to
    QUALIFY row_number() OVER (
        PARTITION BY account_id, effective_from
        ORDER BY effective_to DESC, segment DESC NULLS LAST, customer_name DESC NULLS LAST,
                 city DESC NULLS LAST
    ) = 1
),
starts AS (
    SELECT * FROM daily
    QUALIFY coalesce(segment, '') IS DISTINCT FROM
        lag(coalesce(segment, '')) OVER (PARTITION BY account_id ORDER BY start_date)
)
SELECT account_id, customer_name, city, segment, start_date AS effective_from,
       coalesce(lead(start_date) OVER by_date - 1, DATE '9999-12-31') AS effective_to,
       CASE WHEN lead(start_date) OVER by_date IS NULL THEN 'Y' ELSE 'N' END AS is_active
FROM starts WINDOW by_date AS (PARTITION BY account_id ORDER BY start_date)
