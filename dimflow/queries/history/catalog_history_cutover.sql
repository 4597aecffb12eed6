-- The opening and closing entries of every usable version, and each account's open version.
WITH kept AS (
    SELECT * FROM dim_customer WHERE account_id IS NOT NULL AND effective_to >= effective_from
    QUALIFY row_number() OVER (
        PARTITION BY account_id, effective_from
        ORDER BY effective_to DESC, segment DESC NULLS LAST, customer_name DESC NULLS LAST,
                 city DESC NULLS LAST
    ) = 1
),
entries AS (
    SELECT * REPLACE (DATE '9999-12-31' AS effective_to, 'Y' AS is_active), effective_from AS entered
    FROM kept
    UNION ALL
    SELECT * REPLACE ('N' AS is_active), effective_to + 1 FROM kept
    WHERE effective_to < DATE '9999-12-31'
)
SELECT 'history' AS stored_in, * EXCLUDE (entered), dense_rank() OVER (ORDER BY entered) AS load_seq
FROM entries
UNION ALL
SELECT 'snapshot', * REPLACE (nullif(segment, '') AS segment, 'Y' AS is_active), NULL
FROM kept WHERE effective_to = DATE '9999-12-31'
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY effective_from DESC) = 1
