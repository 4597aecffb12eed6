-- Each account's rows against the table and against the median account.
WITH counts AS (SELECT account_id, count(*) AS n_rows FROM postings GROUP BY account_id)
SELECT *, n_rows / sum(n_rows) OVER () AS share, n_rows / median(n_rows) OVER () AS ratio_to_median,
       n_rows > 5 * median(n_rows) OVER () AS is_hot
FROM counts
