-- Seconds from each current posting to its first ledger entry, per date and upstream system.
WITH current_postings AS (
    SELECT * FROM postings
    QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY revision DESC) = 1
),
bookings AS (
    SELECT posting_id, min(booked_at) AS booked_at FROM ledger_entries GROUP BY posting_id
),
lags AS (
    SELECT business_date, source_system,
           CASE WHEN booked_at < posted_at THEN 0
                ELSE (epoch_us(booked_at) - epoch_us(posted_at)) // 1000000 END AS waited
    FROM current_postings LEFT JOIN bookings USING (posting_id) WHERE posted_at IS NOT NULL
)
SELECT business_date, source_system, count(*) AS n_postings,
       count(*) FILTER (waited IS NULL) AS n_open, count(*) FILTER (waited > 86400) AS n_breaches,
       max(waited) AS max_lag_seconds, avg(waited) AS mean_lag_seconds
FROM lags GROUP BY business_date, source_system
