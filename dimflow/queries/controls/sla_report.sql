-- Durations of the distinct runs against their upstream system's limit.
WITH runs AS (SELECT DISTINCT * FROM load_runs),
timed AS (
    SELECT job_name, source_system, status, coalesce(sla_minutes, 60) AS limit_minutes,
           CASE WHEN finished_at >= started_at
                THEN (epoch_us(finished_at) - epoch_us(started_at)) // 1000000 END AS duration
    FROM runs LEFT JOIN source_systems USING (source_system)
)
SELECT job_name, source_system, limit_minutes, count(*) AS n_runs,
       count(*) FILTER (status = 'FAILED') AS n_failed,
       count(*) FILTER (duration IS NULL) AS n_untimed,
       count(*) FILTER (duration > 60 * CAST(limit_minutes AS BIGINT)) AS n_breaches,
       max(duration) AS max_seconds, avg(duration) AS mean_seconds
FROM timed GROUP BY job_name, source_system, limit_minutes
