"""End-to-end pipelines over a directory of input tables, each a function of ``(spark, data_dir)``.

A plan reads its tables (see ``sources.extracts``), runs jobs or a report and returns a DataFrame.
Output is written to a new location under the shared directory, keeping plans isolated.
Each module's companion ``<module>_sql`` defines the expected results in DuckDB SQL for the tests.
"""
