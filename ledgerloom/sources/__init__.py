"""Table sources and sinks: Parquet directories, CSV extracts and warehouses."""
