"""Reports on taxi trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from eventlake.operators.joins import lookup
from eventlake.operators.quantiles import exact_median


def is_finite_positive(column: str) -> Column:
    """Check for a finite, positive value. NaN is excluded because Spark orders it above infinity."""
    return (col(column) > 0) & (col(column) < float("inf"))


def compute_vendor_stats(trips: DataFrame) -> DataFrame:
    """Compute per-vendor trip counts, plus total distance, total fare and exact median fare of valid trips."""
    is_valid = is_finite_positive("trip_distance") & is_finite_positive("fare_amount")
    totals = trips.groupBy("vendor_id").agg(
        count("*").alias("trips"),
        count_if(col("store_and_fwd_flag") == "Y").alias("forwarded"),
        count_if(is_valid).alias("usable_trips"),
        F.sum(when(is_valid, col("trip_distance"))).alias("total_distance"),
        F.sum(when(is_valid, col("fare_amount"))).alias("total_fare"),
    )
    medians = exact_median(trips.filter(is_valid), ["vendor_id"], "fare_amount")
    return lookup(
        totals,
        medians.withColumnRenamed("median", "median_fare"),
        ["vendor_id"],
        "left",
    )
