"""Time-series operators over each key's ordered rows.

A window partitioned only by key sends all of that key's rows to one task. To handle skew, these
operators pre-aggregate to one row per second or time bucket and, where that is still large, also
partition by day. Task size is then bounded by the time range rather than by the key's row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    timestamp_seconds,
    try_element_at,
    unix_seconds,
    when,
)

from eventlake.functions import times
from eventlake.operators.joins import lookup


def detect_value_changes(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Return each key's first value and every subsequent change, with their timestamps.

    Null values are ignored. If several values share a timestamp, the maximum is used.
    """
    day = times.time_bucket_index(time_col, times.DAY)
    is_first_of_day = col("_before").isNull()
    daily_window = Window.partitionBy(*keys, day).orderBy(time_col)
    full_day_window = daily_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Only the first value of each day needs to be compared across days.
    cross_day_window = Window.partitionBy(*keys, when(~is_first_of_day, day)).orderBy(
        time_col
    )
    has_changed = ~col(value_col).eqNullSafe(col("_before"))
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, time_col)
        .agg(F.max(value_col).alias(value_col))
        .withColumn("_before", lag(value_col).over(daily_window))
        .withColumn("_closing", last(value_col).over(full_day_window))
        .filter(has_changed)
        .withColumn(
            "_before", coalesce("_before", lag("_closing").over(cross_day_window))
        )
        .filter(has_changed)
        .drop("_before", "_closing")
    )


def with_sequence_and_next_time(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add a 1-based sequence ``number`` and the ``next`` row's timestamp within each key.

    Timestamps must be unique per key.
    """
    day_keys = [*keys, "_day"]
    bucketed_df = df.withColumn("_day", times.time_bucket_index(time_col, times.DAY))
    daily_window = Window.partitionBy(*day_keys).orderBy(time_col)
    cross_day_window = Window.partitionBy(*keys).orderBy("_day")
    day_offsets_df = (
        bucketed_df.groupBy(*day_keys)
        .agg(count("*").alias("_points"), F.min(time_col).alias("_first"))
        .select(
            *day_keys,
            (F.sum("_points").over(cross_day_window) - col("_points")).alias(
                "_earlier"
            ),
            lead("_first").over(cross_day_window).alias("_next_day"),
        )
    )
    numbered_df = bucketed_df.withColumns(
        {
            "number": row_number().over(daily_window),
            "next": lead(time_col).over(daily_window),
        }
    )
    return lookup(numbered_df, day_offsets_df, day_keys).select(
        *df.columns,
        (col("_earlier") + col("number")).alias("number"),
        coalesce("next", "_next_day").alias("next"),
    )


def as_of_join(
    df: DataFrame,
    observations_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add the latest ``value_col`` observed for each row's key at or before its ``time_col``.

    The starting value and an array of changes are computed per key and hour. These are attached
    with an equi-join on key and hour, so ``df`` is never sorted by timestamp.
    """
    join_keys = [*keys, "_hour"]
    hour_bucket = times.time_bucket_index(time_col, times.HOUR).alias("_hour")
    bucketed_df = df.select("*", hour_bucket)
    changes_df = detect_value_changes(
        observations_df, keys, time_col, value_col
    ).select(*keys, hour_bucket, struct(time_col, value_col).alias("_change"))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    closing_value = try_element_at("_changes", lit(-1))[value_col]
    hourly_df = (
        changes_df.unionByName(
            bucketed_df.select(*join_keys).distinct(), allowMissingColumns=True
        )
        .groupBy(*join_keys)
        .agg(sort_array(collect_list("_change")).alias("_changes"))
        .withColumn(
            "_opening", last(closing_value, ignorenulls=True).over(preceding_window)
        )
        .filter(isnotnull("_opening") | (array_size("_changes") > 0))
    )
    applicable_changes = F.filter(
        "_changes", lambda change: change[time_col] <= col(time_col)
    )
    as_of_value = coalesce(
        try_element_at(applicable_changes, lit(-1))[value_col], col("_opening")
    )
    return lookup(bucketed_df, hourly_df, join_keys, "left").select(
        *df.columns, as_of_value.alias(value_col)
    )


def sessionize(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_seconds: int,
) -> DataFrame:
    """Add a per-key ``session`` number that increments after a gap of more than ``gap_seconds``.

    Pass intervals rather than individual events: events in the same ``gap_seconds`` time bucket
    always share a session, so they can be pre-aggregated.
    """
    key_window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    max_previous_end = F.max(end_col).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = times.seconds_between(max_previous_end, start_col) > gap_seconds
    flagged_df = intervals_df.withColumn("session", is_new_session)
    return flagged_df.withColumn("session", count_if("session").over(key_window))


def find_peak_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_seconds: int,
    min_count: int = 1,
) -> DataFrame:
    """Find each key's sliding window with the highest row count, breaking ties by earliest start.

    A window starts at a row's timestamp and spans ``window_seconds``, end-exclusive. Returns
    ``peak`` and ``peak_start`` for keys whose peak is at least ``min_count``.
    """
    per_second_df = df.groupBy(*keys, unix_seconds(time_col).alias("_second")).agg(
        count("*").alias("_rows")
    )
    # Replicate each day's first seconds into the previous day for windows that cross midnight.
    second = col("_second")
    day_buckets = sequence(
        floor((second - window_seconds + 1) / times.DAY), floor(second / times.DAY)
    )
    sliding_window = (
        Window.partitionBy(*keys, "_day")
        .orderBy(second)
        .rangeBetween(0, window_seconds - 1)
    )
    peak_start = timestamp_seconds(-col("best.earliness"))
    return (
        per_second_df.withColumn("_day", explode(day_buckets))
        .withColumn("peak", F.sum("_rows").over(sliding_window))
        .filter(col("peak") >= min_count)
        .groupBy(*keys)
        .agg(F.max(struct("peak", (-second).alias("earliness"))).alias("best"))
        .select(*keys, "best.peak", peak_start.alias("peak_start"))
    )
