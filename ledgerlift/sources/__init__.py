"""Data sources and sinks: Parquet on any Hadoop file system, and SQL warehouses."""
