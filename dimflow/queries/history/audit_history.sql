-- Rows concerned by each kind of fault, per account.
WITH keyed AS (SELECT * FROM dim_customer WHERE account_id IS NOT NULL),
steps AS (
    SELECT account_id, effective_from - max(effective_to) OVER (
        PARTITION BY account_id ORDER BY effective_from, effective_to
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS step
    FROM keyed WHERE effective_from <= effective_to
)
SELECT account_id, 'several_active' AS fault, count(*) AS n_rows
FROM keyed WHERE is_active = 'Y' GROUP BY account_id HAVING count(*) > 1
UNION ALL
SELECT account_id, 'no_active', count(*)
FROM keyed GROUP BY account_id HAVING NOT bool_or(is_active = 'Y')
UNION ALL
SELECT account_id, 'inverted', count(*)
FROM keyed WHERE effective_to < effective_from GROUP BY account_id
UNION ALL
SELECT account_id, 'flag_mismatch', count(*)
FROM keyed WHERE (is_active = 'Y') <> (effective_to = DATE '9999-12-31') GROUP BY account_id
UNION ALL
SELECT account_id, 'overlap', count(*) FROM steps WHERE step <= 0 GROUP BY account_id
UNION ALL
SELECT account_id, 'gap', count(*) FROM steps WHERE step > 1 GROUP BY account_id
UNION ALL
SELECT account_id, 'no_key', count(*) FROM dim_customer WHERE account_id IS NULL GROUP BY account_id
