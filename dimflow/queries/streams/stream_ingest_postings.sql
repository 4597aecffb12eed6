-- All posting rows by arrival day and upstream system.
SELECT CAST(received_at AS DATE) AS ingest_date, source_system, count(*) AS n_rows,
       count(DISTINCT posting_id) AS n_postings,
       CAST(coalesce(sum(amount_cents), 0) AS BIGINT) AS amount_cents,
       max(received_at) AS last_received_at
FROM postings GROUP BY 1, 2
