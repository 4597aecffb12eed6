-- Time is cut at every start and end. Each piece is looked up on both sides, and neighbouring
-- pieces with the same finding are joined.
WITH versions AS (
    SELECT 'dimension' AS side, account_id, segment, effective_from, effective_to
    FROM dim_customer WHERE account_id IS NOT NULL
    UNION ALL
    SELECT 'log', account_id, segment, effective_from, effective_to FROM dim_customer_hist
    QUALIFY row_number() OVER (PARTITION BY account_id, effective_from ORDER BY load_seq DESC) = 1
),
cuts AS (
    SELECT DISTINCT account_id, greatest(unnest([effective_from, effective_to + 1]), since) AS day
    FROM versions, (SELECT min(effective_from) AS since FROM dim_customer_hist)
    WHERE since IS NOT NULL
),
winners AS (
    SELECT c.account_id, day, side, coalesce(segment, '') AS segment
    FROM cuts c JOIN versions v
      ON v.account_id = c.account_id AND day BETWEEN effective_from AND effective_to
    QUALIFY row_number() OVER (
        PARTITION BY c.account_id, day, side
        ORDER BY effective_from DESC, effective_to DESC, v.segment DESC NULLS LAST
    ) = 1
),
pieces AS (
    SELECT account_id, day, lead(day) OVER (PARTITION BY account_id ORDER BY day) - 1 AS last_day,
           max(segment) FILTER (side = 'dimension') AS in_dimension,
           max(segment) FILTER (side = 'log') AS in_log
    FROM cuts LEFT JOIN winners USING (account_id, day)
    GROUP BY account_id, day
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY day)
              - row_number() OVER (PARTITION BY account_id, in_dimension, in_log ORDER BY day) AS run
    FROM pieces
)
SELECT account_id, min(day) AS first_day, max(last_day) AS last_day,
       CASE WHEN in_log IS NULL THEN 'only_dimension' WHEN in_dimension IS NULL THEN 'only_log'
            ELSE 'segment' END AS break_type,
       nullif(in_dimension, '') AS dimension_segment, nullif(in_log, '') AS log_segment
FROM numbered WHERE in_dimension IS DISTINCT FROM in_log
GROUP BY account_id, in_dimension, in_log, run
