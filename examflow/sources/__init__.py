"""Table I/O: landed text files, Parquet tables, partitioned and incremental writes."""
