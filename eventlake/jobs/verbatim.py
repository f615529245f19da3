"""Land all archives byte for byte under their original names, and load the intact ones.

``landing.land`` rejects archives that fail to decompress and splits high-volume hours. This module
preserves exactly what was downloaded, including corrupt archives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from eventlake import events
from eventlake.scratch import cached
from eventlake.sources.intact import IntactArchives
from eventlake.sources.raw_zone import (
    RawZone,
    source_archive_name,
    hour_folder,
    hour_partition_keys,
)
from eventlake.storage import files
from eventlake.storage.datasets import Dataset


def land_verbatim(spark: SparkSession, source: str, raw_root: str) -> RawZone:
    """Copy each archive under ``source`` into its hour folder, overwriting existing contents."""
    zone = RawZone(spark, raw_root)
    zone.land_verbatim(source)
    return zone


def load_intact_archives(zone: RawZone, destination: str) -> DataFrame:
    """Curate the intact archives into the dataset in ``destination``, and report on all archives.

    Overwrites their events' hourly partitions and truncates those that the zone's archives no
    longer populate. The load is thus idempotent and leaves no rows from archives that have since
    become corrupt. Returns each archive's ``folder``, its ``status``, ``line_count`` and
    ``byte_count`` from the zone's verification, and the number of ``events`` loaded.
    """
    spark = zone.spark
    file_name = col("file_name")
    health_df = zone.verify()
    schema = events.build_curated_schema().add("source_file", "string")
    dataset = Dataset(spark, destination, schema, events.HOUR_KEYS)

    def load_partitions(lines: DataFrame) -> None:
        tagged_df = lines.withColumn(
            "source_file", source_archive_name(col("file_path"))
        )
        records = events.curate_lines(tagged_df, keep=["source_file"])
        if not (existing_partitions := set(dataset.partitions())):
            dataset.overwrite_partitions(records)
            return
        with cached(records):
            dataset.overwrite_partitions(records)
            remaining_df = dataset.read(
                existing_partitions - set(dataset.partitions_of(records))
            )
        stale_df = remaining_df.join(
            health_df, col("source_file") == file_name, "left_semi"
        )
        dataset.empty_partitions(dataset.partitions_of(stale_df))

    IntactArchives(spark, files.literal(zone.root), missing_ok=True).feed(
        load_partitions
    )
    event_counts = dataset.read().groupBy(col("source_file").alias("file_name")).count()
    folder = hour_folder(*[key.cast("int") for key in hour_partition_keys(file_name)])
    return health_df.join(event_counts, "file_name", "left").select(
        file_name,
        folder.alias("folder"),
        "status",
        "line_count",
        "byte_count",
        coalesce("count", lit(0)).alias("events"),
    )
