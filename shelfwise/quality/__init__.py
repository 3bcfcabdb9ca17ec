"""Data quality jobs that detect and quarantine invalid rows, since Parquet enforces no constraints."""
