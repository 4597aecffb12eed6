-- A file per arrival day before, and one file after compaction; that holds while a partition is
-- smaller than the target file size.
SELECT business_date, count(DISTINCT CAST(received_at AS DATE)) AS files_before,
       files_before >= 5 AS compacted, if(compacted, 1, files_before) AS files_after,
       count(*) AS n_rows, CAST(coalesce(sum(amount_cents), 0) AS BIGINT) AS amount_cents
FROM postings GROUP BY business_date
