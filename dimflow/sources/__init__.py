"""I/O for catalog tables, their partitions and file layout, and CSV directory trees."""
