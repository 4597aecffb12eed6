-- First and later version starts per day, against the accounts known before that day.
WITH starts AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY effective_from) AS place
    FROM (SELECT DISTINCT account_id, effective_from FROM dim_customer WHERE account_id IS NOT NULL)
),
daily AS (
    SELECT effective_from AS load_date, count(*) FILTER (place = 1) AS n_new,
           count(*) FILTER (place > 1) AS n_changed
    FROM starts GROUP BY effective_from
),
cumulative AS (
    SELECT *, CAST(sum(n_new) OVER (ORDER BY load_date) - n_new AS BIGINT) AS accounts_before
    FROM daily
)
SELECT *, n_changed / nullif(accounts_before, 0) AS churn_rate,
       load_date = last_day(load_date) AS is_month_end
FROM cumulative
