"""Scratch storage in a directory shared by all cluster nodes."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from eventlake.session import is_single_machine, settings
from eventlake.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Upstream shuffle files are never read again once the data is materialized.
MATERIALIZE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_created_folders: list[str] = []


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    A single-machine session without the setting gets a temporary folder. A cluster does not,
    because its executors could not read what another machine wrote there.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_single_machine(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventlake-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory and register it for cleanup."""
    name = f"eventlake-{label}-{files.generate_unique_name()}"
    folder = files.qualify(spark, files.join(get_shared_folder(spark), name))
    _created_folders.append(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and return a DataFrame that reads it back.

    The data survives executor loss. Unlike ``checkpoint()``, this also gives the optimizer accurate
    size statistics, whose estimates would otherwise compound with every iteration of a loop.
    """
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, "rows")
    with settings(spark, MATERIALIZE_SETTINGS):
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    # Let AQE coalesce the output; otherwise even tiny data caches one block per shuffle partition.
    coalesce_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with settings(rows.sparkSession, coalesce_conf):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def clear(spark: SparkSession) -> None:
    """Delete this process's scratch directories, invalidating any DataFrames that read them."""
    while _created_folders:
        files.remove_working_folder(spark, _created_folders.pop())
