-- Live files per partition; small is below 128 MiB and the target is 512 MiB.
SELECT table_name, partition_value, count(*) AS n_files,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       count(*) FILTER (size_bytes < 134217728) AS n_small,
       CAST(sum(if(size_bytes < 134217728, size_bytes, 0)) AS BIGINT) AS small_bytes,
       CAST(greatest(ceil(sum(size_bytes) / 536870912), 1) AS BIGINT) AS ideal_files,
       n_small >= 10 AS needs_compaction
FROM table_files WHERE removed_at IS NULL GROUP BY table_name, partition_value
