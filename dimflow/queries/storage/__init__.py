"""Table partitioning, compaction and storage monitoring queries."""
