"""I/O for input tables, bronze partitions, partitioned Parquet, CSV and the catalog."""
