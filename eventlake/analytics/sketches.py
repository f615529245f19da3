"""Approximate aggregations using fixed-size sketches, which avoid shuffling the events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
)

from eventlake import events
from eventlake.analytics.repositories import OPENED
from eventlake.functions import times

# 2^15 registers: at most 16 KB per day, with a standard error of about 0.6%.
HLL_PRECISION = 15

# Number of counters in the frequent-items sketch; count error is at most 0.1% of all rows.
MAX_TRACKED_ITEMS = 4_096
MERGE_GROUPS = 64

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def daily_user_sketches(events_df: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of user ids per ``event_date``."""
    return (
        events.drop_nulls(events_df, "user_id", "created_at")
        .groupBy(times.utc_date("created_at").alias("event_date"))
        .agg(hll_sketch_agg("user_id", HLL_PRECISION).alias("sketch"))
    )


def estimate_distinct_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and all-time distinct users using only the daily sketches."""
    day = col("event_date")
    period_starts = create_map(
        lit("day"), day, lit("week"), times.week_start(day), lit("all"), lit(None)
    )
    return (
        sketches.select("*", explode(period_starts).alias("period", "start"))
        .groupBy("period", "start")
        .agg(
            coalesce("start", F.min(day)).alias("period_start"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("users"),
        )
        .drop("start")
    )


def estimate_top_repositories(
    events_df: DataFrame, min_share: float = 0.004
) -> DataFrame:
    """Estimate event counts for repositories with roughly ``min_share`` or more of all events.

    Each task builds a frequent-items sketch of its rows. The sketches are merged in two stages so
    that no single task has to merge all of them.
    """
    partial_sketches = (
        events.drop_nulls(events_df, "repository_id")
        .groupBy(pmod(spark_partition_id(), lit(MERGE_GROUPS)).alias("group"))
        .agg(
            expr(f"approx_top_k_accumulate(repository_id, {MAX_TRACKED_ITEMS})").alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {MAX_TRACKED_ITEMS}), {MAX_TRACKED_ITEMS})"
    # Group by a constant so empty input returns no rows; merging zero sketches would fail.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(top_k_sql).alias("top"), F.sum("rows").alias("rows")
    )
    return (
        merged.select("rows", inline("top"))
        .filter(col("count") >= min_share * col("rows"))
        .select(col("item").alias("repository_id"), col("count").alias("events"))
    )


def estimate_change_size_quantiles(
    events_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of lines added by opened pull requests, per language."""
    opened = events_df.filter(
        events.has_event_type(events.PULL_REQUEST) & (col("action") == OPENED)
    )
    quantiles = percentile_approx(
        "additions", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        events.drop_nulls(opened, "additions")
        .groupBy("language")
        .agg(
            count("*").alias("pull_requests"),
            *[
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )
