-- The rules that each distinct batch record fails.
WITH checked AS (
    SELECT record_id, account_id, concat_ws(',',
        CASE WHEN account_id IS NULL THEN 'missing_key' END,
        CASE WHEN count(account_id) OVER (PARTITION BY account_id) > 1 THEN 'duplicate_key' END,
        CASE WHEN coalesce(trim(customer_name, ' '), '') = '' THEN 'blank_name' END,
        CASE WHEN coalesce(trim(segment, ' '), '') = '' THEN 'blank_segment' END,
        CASE WHEN risk_grade < 1 OR risk_grade > 10 THEN 'bad_grade' END,
        CASE WHEN system_name IS NULL THEN 'unknown_source' END
    ) AS reasons
    FROM (SELECT DISTINCT * FROM customer_batch) LEFT JOIN source_systems USING (source_system)
)
SELECT record_id, account_id, reasons = '' AS accepted, reasons FROM checked
