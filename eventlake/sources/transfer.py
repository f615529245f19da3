"""Copy archives byte for byte in a single Spark job, reading each source once.

Each task validates an archive while streaming it to a staging file, then publishes it to its final
path. Every attempt uses its own staging files and publishes identical bytes, so task failures,
retries and speculative execution are safe.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eventlake.scratch import materialize
from eventlake.sources import integrity
from eventlake.sources.integrity import HEALTH_COLUMNS, ArchiveHealth
from eventlake.sources.stores import StoreRegistry
from eventlake.storage import files


def copy_archives(
    spark: SparkSession,
    target_dirs: Mapping[str, str],
    drafts: str,
    is_ready: Callable[[ArchiveHealth], bool],
) -> DataFrame:
    """Copy each archive to its target directory under the same name, overwriting if it exists.

    Returns each ``file_name`` with its ``ArchiveHealth``. An archive that fails ``is_ready``, or
    whose target directory contains other files, is not published. It stays in the ``drafts``
    staging directory, with its path in the ``draft`` column. ``drafts`` must be in the same store
    as the target directories.
    """
    stores = StoreRegistry.holding(spark, [*target_dirs, drafts])
    manifest_df = integrity.manifest(
        spark, list(target_dirs), folder=list(target_dirs.values())
    )
    result_schema = f"file_name string, draft string, {HEALTH_COLUMNS}"
    copy_archive = partial(_copy, stores, drafts, is_ready)
    return materialize(
        integrity.for_each_file(manifest_df, copy_archive, result_schema)
    )


def _copy(
    stores: StoreRegistry,
    drafts: str,
    is_ready: Callable[[ArchiveHealth], bool],
    location: str,
    folder: str,
) -> Iterator[list[tuple]]:
    file_name = files.base_name(location)
    staged_file = files.join(drafts, files.generate_unique_name(), file_name)
    health = integrity.check_archive(stores.copy(location, staged_file))
    if is_ready(health) and stores.names_in(folder) <= {file_name}:
        stores.publish(staged_file, files.join(folder, file_name))
        staged_file = None
    yield [(file_name, staged_file, *health)]
