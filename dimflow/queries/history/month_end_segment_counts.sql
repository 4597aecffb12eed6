-- Accounts by the segment of their winning version at each month end.
WITH month_ends AS (
    SELECT last_day(DATE '2021-01-01' + to_months(CAST(n AS INTEGER))) AS month_end
    FROM range(61) AS months(n)
),
winners AS (
    SELECT month_end, segment
    FROM month_ends JOIN dim_customer ON month_end BETWEEN effective_from AND effective_to
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY month_end, account_id
        ORDER BY effective_from DESC, effective_to DESC, segment DESC NULLS LAST
    ) = 1
)
SELECT month_end, segment, count(*) AS n_accounts FROM winners GROUP BY month_end, segment
