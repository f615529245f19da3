"""Data sources: hourly archives, the raw zone, object stores and Parquet extracts."""
