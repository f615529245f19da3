"""File utilities built on the Hadoop FileSystem API, so they work on any store Spark can read."""

import json
import re
import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

MOVES_AT_ONCE = 8


def join(folder: str, *names: str) -> str:
    """Join ``folder`` and ``names`` into a single path."""
    return "/".join([folder.rstrip("/"), *names])


def base_name(location: str) -> str:
    """Return the last component of a path."""
    return location.rstrip("/").rpartition("/")[2]


def generate_unique_name() -> str:
    """Generate a random file or directory name that is unique across runs."""
    return uuid.uuid4().hex[:16]


def literal(location: str) -> str:
    """Escape glob metacharacters so that ``location`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def set_hadoop_conf(spark: SparkSession, values: Mapping[str, str]) -> None:
    """Set Hadoop configuration values on a running session. They also propagate to its tasks."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for key, value in values.items():
        hadoop_conf.set(key, value)


def get_hadoop_conf(spark: SparkSession, key: str) -> str | None:
    """Return a Hadoop configuration value, or ``None`` if it is unset."""
    return spark._jsc.hadoopConfiguration().get(key)


def qualify(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI that resolves identically in every process."""
    filesystem, path = _open(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    filesystem, path = _open(spark, location)
    return filesystem.exists(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted file and directory paths matching a glob, or an empty list if none do."""
    filesystem, path = _open(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or ()
    )


def glob_visible_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return escaped ``glob_paths`` results, skipping those where ``*`` matched a hidden name."""
    pattern_parts = pattern.rstrip("/").split("/")

    def is_hidden(location: str) -> bool:
        aligned_parts = zip(reversed(pattern_parts), reversed(location.split("/")))
        return any(
            part[:1] == "*" and name[:1] in ("_", ".") for part, name in aligned_parts
        )

    return [
        literal(location)
        for location in glob_paths(spark, pattern)
        if not is_hidden(location)
    ]


def list_data_files(
    spark: SparkSession, root: str, folders: Iterable[str]
) -> list[str]:
    """List the non-hidden files in ``folders`` under ``root``, as paths relative to ``root``."""

    def list_visible_files(folder: str) -> list[str]:
        names = map(base_name, glob_paths(spark, literal(join(root, folder)) + "/*"))
        return [join(folder, name) for name in names if name[0] not in "._"]

    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        return [
            path for paths in pool.map(list_visible_files, folders) for path in paths
        ]


def list_input_files(rows: DataFrame) -> list[str]:
    """Return a DataFrame's input files, sorted and normalized to the URI format of ``qualify``."""
    return sorted(unquote(uri).replace(":///", ":/", 1) for uri in rows.inputFiles())


def input_size(rows: DataFrame) -> int:
    """Return a single-source DataFrame's input size in bytes, from Spark's existing file listing."""
    relation = rows._jdf.queryExecution().analyzed().collectLeaves().head()
    return int(relation.stats().sizeInBytes())


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parent directories if they do not exist."""
    filesystem, path = _open(spark, folder)
    filesystem.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one filesystem, raising if the target exists."""
    filesystem, source_path = _open(spark, source)
    target_path = _hadoop_path(spark, target)
    if filesystem.exists(target_path):
        raise FileExistsError(target)
    filesystem.mkdirs(target_path.getParent())
    if not filesystem.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}.")


def move_all(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Move files to their targets in parallel, since object stores implement rename as a copy."""
    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        list(pool.map(partial(move, spark), targets.keys(), targets.values()))


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Atomically create a small file."""
    temp_file = join(location.rpartition("/")[0], f".draft-{generate_unique_name()}")
    filesystem, path = _open(spark, temp_file)
    stream = filesystem.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_file, location)


def write_json(spark: SparkSession, location: str, value: Any) -> None:
    """Atomically create a small JSON file."""
    write_bytes(spark, location, json.dumps(value, indent=1).encode())


def read_json(spark: SparkSession, location: str) -> Any:
    """Read and parse a small JSON file."""
    filesystem, path = _open(spark, location)
    stream = filesystem.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def remove_working_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a working directory. Use only on ones the caller created in this run."""
    filesystem, path = _open(spark, folder)
    filesystem.delete(path, True)


def _hadoop_path(spark: SparkSession, location: str) -> Any:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)


def _open(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = _hadoop_path(spark, location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
