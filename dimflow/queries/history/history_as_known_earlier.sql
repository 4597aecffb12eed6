-- The standing rows of the loads before the first one that brought a February version.
WITH cut AS (
    SELECT min(load_seq) AS cut_seq FROM dim_customer_hist WHERE effective_from >= DATE '2026-02-01'
),
marked AS (
    SELECT *, load_seq < max(load_seq) OVER (PARTITION BY account_id, effective_from)
        AS superseded_since
    FROM dim_customer_hist
)
SELECT * FROM marked WHERE coalesce(load_seq < (SELECT cut_seq FROM cut), true)
QUALIFY row_number() OVER (PARTITION BY account_id, effective_from ORDER BY load_seq DESC) = 1
