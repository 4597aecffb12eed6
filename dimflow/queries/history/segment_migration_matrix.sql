-- Accounts by their segments on two dates a year apart.
WITH earlier AS (
    SELECT account_id, nullif(segment, '') AS label FROM dim_customer
    WHERE account_id IS NOT NULL AND DATE '2025-02-25' BETWEEN effective_from AND effective_to
    QUALIFY row_number() OVER (
        PARTITION BY account_id
        ORDER BY effective_from DESC, effective_to DESC, segment DESC NULLS LAST
    ) = 1
),
later AS (
    SELECT account_id, nullif(segment, '') AS label FROM dim_customer
    WHERE account_id IS NOT NULL AND DATE '2026-02-25' BETWEEN effective_from AND effective_to
    QUALIFY row_number() OVER (
        PARTITION BY account_id
        ORDER BY effective_from DESC, effective_to DESC, segment DESC NULLS LAST
    ) = 1
)
SELECT CASE WHEN e.account_id IS NULL THEN 'entered'
            WHEN l.account_id IS NULL THEN 'left'
            WHEN e.label IS NOT DISTINCT FROM l.label THEN 'stayed'
            ELSE 'moved' END AS movement,
       e.label AS segment_before, l.label AS segment_after, count(*) AS n_accounts
FROM earlier e FULL JOIN later l ON e.account_id = l.account_id
GROUP BY 1, 2, 3
