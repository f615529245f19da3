"""PySpark jobs that turn hourly event archives into tables, reports and models.

Importing the package does not start a SparkSession. Functions take either DataFrames or a session
and paths. All paths are Hadoop-compatible URIs.
"""

__version__ = "0.1.0"
