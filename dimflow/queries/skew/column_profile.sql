-- Nulls, distinct values and the most frequent value of each posting column.
WITH cells AS (
    SELECT * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM postings)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        posting_id, revision, account_id, business_date, amount_cents, status, product,
        source_system, posted_at, received_at, narrative
    ))
),
counts AS (SELECT column_name, cell, count(*) AS n FROM cells GROUP BY column_name, cell)
SELECT column_name, CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(sum(if(cell IS NULL, n, 0)) AS BIGINT) AS n_null, count(cell) AS n_distinct,
       max(if(cell IS NULL, 0, n)) AS top_value_rows
FROM counts GROUP BY column_name
