-- The batch's raw text as a short name, a whole number and a date, with loss flags.
WITH converted AS (
    SELECT *,
           CASE WHEN regexp_full_match(credit_limit, ' *[+-]?[0-9]+(\.[0-9]+)? *')
                THEN TRY_CAST(split_part(trim(credit_limit), '.', 1) AS INTEGER) END AS whole_limit,
           CASE WHEN regexp_full_match(customer_since, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                 AND NOT contains(customer_since, '0000-')
                THEN TRY_CAST(trim(customer_since) AS DATE) END AS since_date
    FROM customer_batch
)
SELECT record_id, left(c.customer_name, 20) AS customer_name, whole_limit AS credit_limit,
       since_date AS customer_since, CAST(is_resident AS VARCHAR) AS is_resident,
       coalesce(length(c.customer_name) > 20, false)
           OR (whole_limit IS NOT NULL AND regexp_matches(c.credit_limit, '\.0*[1-9]'))
           AS truncated,
       (c.credit_limit IS NOT NULL AND whole_limit IS NULL)
           OR (c.customer_since IS NOT NULL AND since_date IS NULL) AS failed
FROM converted c
