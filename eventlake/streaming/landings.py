"""A streaming source driven by a raw zone's health log instead of directory listings.

A plain file source lists the whole zone for every batch, fails on a corrupt file and never rereads
a path. The health log has one small file per landing and records which archives decompress.
"""

import logging
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, explode, lit

from eventlake.session import get_shuffle_partitions
from eventlake.sources import archives, integrity, raw_zone
from eventlake.sources.raw_zone import RawZone
from eventlake.sources.stores import StoreRegistry
from eventlake.storage import files
from eventlake.streaming.base import read_parquet_stream

_log = logging.getLogger(__name__)


def read_landed_stream(zone: RawZone, files_per_batch: int | None = None) -> DataFrame:
    """Stream each ``line``, with its ``archive_hour``, from archives that land intact in ``zone``.

    Each archive is emitted once, as of the first time the stream finds it intact. Corrupt or empty
    archives are skipped without blocking the stream and picked up when they are landed again. The
    state holds one file name per hour. ``files_per_batch`` counts health log files.

    A batch usually has few archives, so their lines are repartitioned in chunks for parallelism.
    """
    spark, health_log = zone.spark, zone.health
    stores = StoreRegistry.holding(spark, [zone.root])
    num_partitions = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    files.make_folder(spark, health_log.folder)
    log_df = read_parquet_stream(
        spark, files.literal(health_log.folder), health_log.schema, files_per_batch
    )

    file_name = col("file_name")
    hour_dir = raw_zone.hour_folder(
        *[key.cast("int") for key in raw_zone.hour_partition_keys(file_name)]
    )
    archive_dir = concat(lit(files.join(zone.root, "")), hour_dir).alias("home")
    intact_df = integrity.for_each_file(
        health_log.arrivals(log_df)
        .select(file_name, archive_dir)
        .repartition(num_partitions, file_name),
        partial(_list_files_if_intact, stores),
        "file_name string, parts array<string>",
    )
    parts_df = intact_df.dropDuplicates(["file_name"]).select(
        file_name, explode("parts").alias("part")
    )
    chunks_df = integrity.for_each_file(
        parts_df.repartition(num_partitions, "part"),
        partial(_read_line_batches, stores),
        "file_name string, part string, run bigint, lines array<binary>",
    )
    repartitioned_df = chunks_df.repartition(num_partitions, "part", "run")
    with_hour_df = repartitioned_df.select(
        "lines", archives.archive_start(file_name).alias("archive_hour")
    )
    lines_df = with_hour_df.select(explode("lines").alias("line"), "archive_hour")
    return lines_df.withColumn("line", col("line").cast("string"))


def _list_files_if_intact(
    stores: StoreRegistry, file_name: str, home: str
) -> Iterator[list[tuple]]:
    # Revalidate: the log entry may be stale, and a corrupt file must not be partially emitted.
    names = [
        name
        for name in stores.names_in(home)
        if name.endswith(".gz") and name[0] not in "._"
    ]
    part_paths = [files.join(home, name) for name in sorted(names)]
    statuses = {
        integrity.check_archive(stores.read(path)).status for path in part_paths
    }
    if statuses - {integrity.EMPTY} == {integrity.OK}:
        yield [(file_name, part_paths)]
    else:
        _log.warning("%s is no longer whole and is left out; land it again.", home)


def _read_line_batches(
    stores: StoreRegistry, file_name: str, part: str
) -> Iterator[list[tuple]]:
    for chunk_id, lines in enumerate(
        filter(None, integrity.iter_line_batches(stores.read(part)))
    ):
        if not chunk_id:
            # Strip the byte order mark from the first line, as the batch loads do.
            lines[0] = lines[0].removeprefix("\ufeff".encode())
        yield [(file_name, part, chunk_id, lines)]
