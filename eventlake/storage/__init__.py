"""Storage layer: partitioned Parquet datasets and catalog tables."""
