-- A crowded partition's small files in id order, cut into groups every 384 MiB.
SELECT file_id, table_name, partition_value, size_bytes,
       CAST((sum(size_bytes) OVER by_id - size_bytes) // 402653184 + 1 AS INTEGER) AS group_no
FROM table_files WHERE removed_at IS NULL AND size_bytes < 134217728
WINDOW by_id AS (PARTITION BY table_name, partition_value ORDER BY file_id)
QUALIFY count(*) OVER (PARTITION BY table_name, partition_value) >= 10
