-- Posting ids that one side lacks, or that were first booked over a day after they arrived.
WITH received AS (
    SELECT posting_id, min(received_at) AS first_received_at FROM postings GROUP BY posting_id
),
booked AS (
    SELECT posting_id, min(booked_at) AS first_booked_at
    FROM ledger_entries WHERE posting_id IS NOT NULL GROUP BY posting_id
)
SELECT posting_id,
       CASE WHEN first_booked_at IS NULL THEN 'unbooked'
            WHEN first_received_at IS NULL THEN 'unknown'
            WHEN first_booked_at > first_received_at + INTERVAL 24 HOUR THEN 'late' END
           AS item_state,
       first_received_at, first_booked_at
FROM received FULL JOIN booked USING (posting_id) WHERE item_state IS NOT NULL
