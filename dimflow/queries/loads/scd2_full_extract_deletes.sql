-- An account is observed by every extract that holds it, and by every full one that does not. Its
-- first observation is compared with the dimension, and each later one with the one before.
WITH batches AS (
    SELECT * FROM customer_extracts JOIN extract_manifest USING (extract_id)
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY extract_id, account_id ORDER BY record_id DESC) = 1
),
accounts AS (
    SELECT account_id FROM batches UNION SELECT account_id FROM dim_customer WHERE account_id IS NOT NULL
),
observed AS (
    SELECT a.account_id, e.extract_id, e.extract_date, customer_name, city, segment,
           if(record_id IS NULL, 'absent', 'sent ' || coalesce(segment, '')) AS state,
           lag(state) OVER (PARTITION BY a.account_id ORDER BY e.extract_date, e.extract_id) AS prior
    FROM accounts a
    CROSS JOIN (SELECT DISTINCT extract_id, extract_date, extract_kind FROM batches) e
    LEFT JOIN batches b ON b.account_id = a.account_id AND b.extract_id = e.extract_id
    WHERE record_id IS NOT NULL OR e.extract_kind = 'FULL'
),
stored AS (
    SELECT account_id,
           if(count(DISTINCT coalesce(segment, '')) > 1, 'mixed',
              'sent ' || min(coalesce(segment, ''))) AS initial
    FROM dim_customer WHERE is_active = 'Y' GROUP BY account_id
),
changes AS (
    SELECT *, lead(extract_date) OVER (PARTITION BY account_id ORDER BY extract_date, extract_id) AS next_day
    FROM observed LEFT JOIN stored USING (account_id)
    WHERE state <> coalesce(prior, initial, 'absent')
),
first_changes AS (SELECT account_id, min(extract_date) AS day FROM changes GROUP BY account_id)
SELECT d.account_id, d.customer_name, d.city, d.segment, d.effective_from,
       coalesce(day - 1, d.effective_to) AS effective_to,
       if(day IS NULL, d.is_active, 'N') AS is_active
FROM dim_customer d LEFT JOIN first_changes f ON f.account_id = d.account_id AND d.is_active = 'Y'
UNION ALL
SELECT account_id, customer_name, city, segment, extract_date,
       coalesce(next_day - 1, DATE '9999-12-31'), if(next_day IS NULL, 'Y', 'N')
FROM changes WHERE state <> 'absent'
