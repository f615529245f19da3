"""Column expressions for timestamps, text, aggregations and Python UDFs."""
