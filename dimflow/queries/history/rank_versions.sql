-- Each account's rows numbered from the newest, with the segment of the next older row.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY account_id
        ORDER BY effective_from DESC, effective_to DESC, segment DESC NULLS LAST
    ) AS place
    FROM dim_customer WHERE account_id IS NOT NULL
)
SELECT account_id, CAST(place AS INTEGER) AS version_rank, segment, effective_from, effective_to,
       count(*) OVER (PARTITION BY account_id) AS n_versions,
       lead(segment) OVER (PARTITION BY account_id ORDER BY place) AS previous_segment
FROM ranked
