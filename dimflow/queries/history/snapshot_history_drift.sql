-- Accounts whose snapshot row is not the log's latest standing active row.
WITH standing AS (
    SELECT * FROM dim_customer_hist
    QUALIFY row_number() OVER (PARTITION BY account_id, effective_from ORDER BY load_seq DESC) = 1
),
latest AS (
    SELECT * FROM standing WHERE is_active = 'Y'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY effective_from DESC) = 1
),
compared AS (
    SELECT coalesce(h.account_id, s.account_id) AS account_id,
           CASE WHEN s.account_id IS NULL THEN 'missing'
                WHEN h.account_id IS NULL THEN 'extra'
                WHEN coalesce(h.segment, '') <> coalesce(s.segment, '') THEN 'segment'
                WHEN h.effective_from <> s.effective_from THEN 'start_date' END AS drift,
           h.segment AS history_segment, h.effective_from AS history_from,
           s.segment AS snapshot_segment, s.effective_from AS snapshot_from
    FROM latest h FULL JOIN dim_customer_active s ON s.account_id = h.account_id
)
SELECT * FROM compared WHERE drift IS NOT NULL
