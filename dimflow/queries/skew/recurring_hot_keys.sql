-- The days, and runs of days, on which an account holds a twentieth of the postings.
WITH counts AS (
    SELECT business_date, account_id, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY business_date) AS day_rows
    FROM postings WHERE business_date IS NOT NULL GROUP BY business_date, account_id
),
hot AS (
    SELECT *, business_date - CAST(
        row_number() OVER (PARTITION BY account_id ORDER BY business_date) AS INTEGER
    ) AS streak
    FROM counts WHERE account_id IS NOT NULL AND 20 * n >= day_rows
),
streaks AS (SELECT *, count(*) OVER (PARTITION BY account_id, streak) AS streak_days FROM hot)
SELECT account_id, count(*) AS hot_days, min(business_date) AS first_hot_date,
       max(business_date) AS last_hot_date, max(streak_days) AS longest_streak,
       max(n / day_rows) AS peak_share,
       2 * count(*) >= (SELECT count(DISTINCT business_date) FROM postings) AS is_permanent
FROM streaks GROUP BY account_id
