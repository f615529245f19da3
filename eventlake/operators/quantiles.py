"""A distributed exact median. Unlike the built-in, it does not collect a group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log1p, signum

from eventlake.operators.joins import lookup

# Histogram bins per factor of e. Each bin spans about 0.02% of a value's magnitude.
BINS_PER_LOG_UNIT = 4_096


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the exact ``median`` of each key's non-null, finite values.

    For an even count, the two middle values are averaged. Rows are counted per distinct value and
    then per narrow histogram bin. The bin counts identify the bins that contain the median, and
    only the distinct values in those bins are sorted.
    """
    value = col("_value")
    value_counts = (
        df.select(*keys, col(column).cast("double").alias("_value"))
        .filter(F.abs(value) < float("inf"))
        .groupBy(*keys, value)
        .agg(count("*").alias("_rows"))
        .withColumn(
            "_band", floor(signum(value) * log1p(F.abs(value)) * BINS_PER_LOG_UNIT)
        )
    )
    bin_counts = value_counts.groupBy(*keys, "_band").agg(F.sum("_rows").alias("_rows"))
    key_window = Window.partitionBy(*keys)
    median_bins = (
        bin_counts.withColumns(
            {
                "_below": _count_preceding_rows(keys, "_band"),
                "_total": F.sum("_rows").over(key_window),
            }
        )
        .filter(_contains_median())
        .drop("_rows")
    )
    return (
        lookup(value_counts, median_bins, [*keys, "_band"])
        .withColumn(
            "_below", col("_below") + _count_preceding_rows([*keys, "_band"], "_value")
        )
        .filter(_contains_median())
        .groupBy(*keys)
        .agg((F.min(value) / 2 + F.max(value) / 2).alias("median"))
    )


def _count_preceding_rows(keys: Sequence[str], order_by: str) -> Column:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_rows").over(running_window) - col("_rows")


def _contains_median() -> Column:
    """Check whether the ``_rows`` rows at offset ``_below`` include a middle row of ``_total``."""
    offset, total = col("_below"), col("_total")
    return (2 * offset <= total) & (2 * (offset + col("_rows")) >= total)
