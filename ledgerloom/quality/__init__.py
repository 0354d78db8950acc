"""Data quality checks for table constraints. Parquet does not enforce them, so they are validated before every write."""
