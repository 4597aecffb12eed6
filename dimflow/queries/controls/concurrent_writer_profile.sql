-- Each run compared with every run that overlaps it on the same table.
WITH runs AS (SELECT DISTINCT * FROM load_runs WHERE finished_at > started_at),
compared AS (
    SELECT a.target_table, a.run_id, a.started_at, count(*) > 1 AS has_company,
           count(*) FILTER (b.started_at <= a.started_at) AS writers
    FROM runs a JOIN runs b
      ON b.target_table = a.target_table
     AND b.started_at < a.finished_at AND a.started_at < b.finished_at
    GROUP BY a.target_table, a.run_id, a.started_at
)
SELECT target_table, count(*) AS n_runs, count(*) FILTER (has_company) AS n_overlapping,
       max(writers) AS peak_writers, first(started_at ORDER BY writers DESC, started_at) AS peak_at
FROM compared GROUP BY target_table
