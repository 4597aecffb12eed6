-- Every system and calendar day of the log that has no successful ingest.
WITH runs AS (SELECT DISTINCT * FROM load_runs),
calendar AS (
    SELECT source_system, CAST(unnest((
        SELECT generate_series(min(business_date), max(business_date), INTERVAL 1 DAY) FROM runs
    )) AS DATE) AS business_date
    FROM source_systems
),
ingests AS (SELECT * FROM runs WHERE job_name = 'ingest'),
missed AS (
    SELECT source_system, business_date, count(run_id) AS n_attempts
    FROM calendar LEFT JOIN ingests USING (source_system, business_date)
    GROUP BY source_system, business_date HAVING count(*) FILTER (status = 'SUCCEEDED') = 0
)
SELECT *, (
    SELECT max(i.business_date) FROM ingests i
    WHERE i.status = 'SUCCEEDED' AND i.source_system = m.source_system
      AND i.business_date < m.business_date
) AS last_success_date
FROM missed m
