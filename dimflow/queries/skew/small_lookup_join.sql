-- A plain left join of the postings to the upstream systems.
SELECT posting_id, revision, source_system, amount_cents, system_name, business_line
FROM postings LEFT JOIN source_systems USING (source_system)
