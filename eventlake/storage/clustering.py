"""Cluster a single copy of a dataset so that lookups on any of several columns skip most files.

Uses sort-tile-recursive packing (Leutenegger et al., 1997): rows are split into equal-sized range
buckets (slabs) by the first column, and each bucket into files by the last. With f files and two
columns, a value of either column falls within the min/max range of about sqrt(f) files. The sort
direction alternates between buckets so that a file spanning two buckets still has narrow ranges.
"""

import math
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod, struct, when, xxhash64
from pyspark.sql.types import StructType

from eventlake.session import settings
from eventlake.storage import files
from eventlake.storage.base import WRITE_SETTINGS
from eventlake.storage.partitions import ROWS_PER_FILE

MIN_FILES = 64
SAMPLES_PER_BUCKET = 200


class ClusteredDataset:
    """Parquet files under ``folder``, with a per-file min/max index on the clustering columns."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = files.qualify(spark, folder)
        self._index = files.join(self.folder, "_index", "ranges")
        self._description = files.join(self.folder, "_index", "dataset.json")

    def write(
        self, df: DataFrame, columns: Sequence[str], rows_per_file: int = ROWS_PER_FILE
    ) -> None:
        """Write ``df`` to a new directory, clustered by ``columns``, using a single shuffle.

        ``df`` must be read from Parquet files. Output files are roughly equal in size regardless
        of column correlation, and skewed values, including null, span as many files as needed.
        """
        row_count, (*leading_columns, last_column) = df.count(), columns
        num_files = max(MIN_FILES, math.ceil(row_count / rows_per_file))
        num_buckets = round(num_files ** (1 / len(columns)))
        # Salt by row position: it separates identical rows and is deterministic across task retries.
        salted_df = df.withColumn(
            "_lot", xxhash64("_metadata.file_path", "_metadata.row_index")
        )
        is_sampled = (
            pmod("_lot", lit(max(1, row_count // (SAMPLES_PER_BUCKET * num_buckets))))
            == 0
        )
        sample_df = salted_df.filter(is_sampled).select(*leading_columns, "_lot")
        bucket_id = lit(0)
        for column in leading_columns:
            column_bucket = _assign_range_bucket(sample_df, column, num_buckets)
            bucket_id = bucket_id * num_buckets + when(
                bucket_id % 2 == 0, column_bucket
            ).otherwise(num_buckets - 1 - column_bucket)
        is_ascending = col("_slab") % 2 == 0
        sort_keys = (
            "_slab",
            when(is_ascending, col(last_column)),
            when(~is_ascending, col(last_column)).desc(),
        )
        clustered_df = salted_df.withColumn("_slab", bucket_id).repartitionByRange(
            num_files, *sort_keys, F.hash("_lot")
        )
        with settings(self.spark, WRITE_SETTINGS):
            sorted_df = clustered_df.select(df.columns).sortWithinPartitions(*columns)
            sorted_df.write.option("maxRecordsPerFile", 0).parquet(self.folder)
        written_df = self.spark.read.schema(df.schema).parquet(
            files.literal(self.folder)
        )
        min_max_exprs = [
            array(F.min(column), F.max(column)).alias(column) for column in columns
        ]
        grouped_by_file = written_df.groupBy(col("_metadata.file_name").alias("_file"))
        grouped_by_file.agg(*min_max_exprs).write.parquet(self._index)
        metadata = {"schema": df.schema.jsonValue(), "columns": list(columns)}
        files.write_json(self.spark, self._description, metadata)

    def read(self) -> DataFrame:
        """Read the entire dataset."""
        return self._read([self.folder])

    def lookup(self, column: str, value: Any) -> DataFrame:
        """Return rows where a clustering column equals ``value``, using the index to skip files."""
        if column not in files.read_json(self.spark, self._description)["columns"]:
            raise ValueError(f"{self.folder} is not laid out for lookups by {column}.")
        index_df = self.spark.read.parquet(files.literal(self._index))
        lookup_column = col(column)
        candidate_files = (
            index_df.filter(lit(value).between(lookup_column[0], lookup_column[1]))
            .select("_file")
            .collect()
        )
        candidates_df = self._read(
            [files.join(self.folder, name) for (name,) in candidate_files]
        )
        return candidates_df.filter(lookup_column == value)

    def _read(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(
            files.read_json(self.spark, self._description)["schema"]
        )
        return self.spark.read.schema(schema).parquet(*map(files.literal, paths))


def _assign_range_bucket(sample_df: DataFrame, column: str, num_buckets: int) -> Column:
    """Assign rows to equal-sized range buckets on ``column`` and the salt, using binary search."""
    # Collect through Arrow because Row objects drop the time zone from timestamps.
    arrow_table = sample_df.select(column, "_lot").toArrow()
    dtypes = dict(sample_df.dtypes)
    sort_keys = [(name, "ascending") for name in arrow_table.column_names]
    sorted_samples = arrow_table.sort_by(
        sort_keys, null_placement="at_start"
    ).to_pylist()

    def build_search_expr(low: int, high: int) -> Column:
        if high - low == 1 or not sorted_samples:
            return lit(low)
        mid = (low + high) // 2
        boundary = sorted_samples[len(sorted_samples) * mid // num_buckets]
        boundary_literals = [
            lit(value).cast(dtypes[name]).alias(name)
            for name, value in boundary.items()
        ]
        is_below_boundary = struct(*boundary) < struct(*boundary_literals)
        return when(is_below_boundary, build_search_expr(low, mid)).otherwise(
            build_search_expr(mid, high)
        )

    return build_search_expr(0, num_buckets)
