-- Accounts with at least five rows and a twentieth of an hour's arrivals.
WITH counts AS (
    SELECT hour_start, account_id, count(*) AS n_rows,
           CAST(sum(count(*)) OVER (PARTITION BY hour_start) AS BIGINT) AS hour_rows
    FROM (SELECT date_trunc('hour', received_at) AS hour_start, account_id FROM postings)
    GROUP BY hour_start, account_id
)
SELECT *, n_rows / hour_rows AS share
FROM counts WHERE account_id IS NOT NULL AND n_rows >= 5 AND 20 * n_rows >= hour_rows
