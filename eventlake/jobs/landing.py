"""Land the archives for requested date ranges in the raw zone."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    dayofmonth,
    explode,
    isnotnull,
    lit,
    month,
    sequence,
    unix_date,
    when,
    year,
)

from eventlake.functions import times
from eventlake.sources import archives
from eventlake.sources.raw_zone import RawZone, hour_folder

_log = logging.getLogger(__name__)


def create_single_request(
    spark: SparkSession, start: date, end: date | None = None
) -> DataFrame:
    """Create a requests DataFrame containing a single date range."""
    return spark.range(1).select(
        lit(start).alias("start_date"), lit(end).cast("date").alias("end_date")
    )


def build_reload_requests(events_df: DataFrame, key: str) -> DataFrame:
    """Return the date range to fetch for each ``key`` in order to reload all its events."""
    archive_date = times.utc_date("archive_hour")
    return (
        events_df.filter(isnotnull(key))
        .groupBy(key)
        .agg(
            F.min(archive_date).alias("start_date"),
            F.max(archive_date).alias("end_date"),
        )
    )


def expand_requests_to_days(requests: DataFrame) -> DataFrame:
    """Return each requested ``archive_date`` with the number of ``requests`` that cover it.

    A range runs from ``start_date`` to ``end_date`` inclusive. It covers one day if the end is
    null, and is empty if the end precedes the start.
    """
    first_day = col("first")
    last_day = col("last")
    ranges = requests.groupBy(
        unix_date("start_date").alias("first"),
        unix_date(coalesce("end_date", "start_date")).alias("last"),
    ).agg(count("*").alias("requests"))
    return (
        ranges.withColumn(
            "day", explode(when(first_day <= last_day, sequence(first_day, last_day)))
        )
        .groupBy(date_from_unix_date("day").alias("archive_date"))
        .agg(F.sum("requests").alias("requests"))
    )


def expand_requests_to_hours(requests: DataFrame) -> DataFrame:
    """Explode each day from ``expand_requests_to_days`` into one row per ``hour``, 0 to 23."""
    return expand_requests_to_days(requests).withColumn(
        "hour", explode(sequence(lit(0), lit(23)))
    )


def build_archive_manifest(requests: DataFrame) -> DataFrame:
    """Return the source archive name and target raw folder for every requested hour."""
    day, hour = col("archive_date"), col("hour")
    return expand_requests_to_hours(requests).select(
        day,
        hour,
        archives.archive_name(day, hour).alias("source_name"),
        hour_folder(year(day), month(day), dayofmonth(day), hour).alias("raw_folder"),
        "requests",
    )


def land(
    spark: SparkSession, source: str, raw_root: str, requests: DataFrame | None = None
) -> RawZone:
    """Land the archives under ``source``, limited to the dates in ``requests`` if given.

    Archives that fail to decompress are skipped with a logged warning.
    """
    zone = RawZone(spark, raw_root)
    for archive_name in zone.land(
        source, None if requests is None else expand_requests_to_days(requests)
    ):
        _log.warning(
            "%s is damaged and has not been landed; fetch it again.", archive_name
        )
    return zone
