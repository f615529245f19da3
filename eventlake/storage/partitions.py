"""Utilities for partition paths, partition filters and repartitioning before writes."""

import json
import math
import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    lit,
    nullif,
    pmod,
    xxhash64,
)

from eventlake.storage.statements import quoted

# The key values of one partition, as strings. Partition lists are held in driver memory: like
# Spark's own file index, they scale with the number of folders rather than the number of rows.
Partition = tuple[str | None, ...]

ROWS_PER_FILE = 1_000_000

# Spark's placeholder for null values and the characters it escapes in partition paths.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_CHARS_TO_ESCAPE = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

_SEPARATOR = "\x1f"


def format_partition_path(keys: Sequence[str], partition: Partition) -> str:
    """Return the partition's path relative to the root, such as ``year=2024/month=1``."""

    def escape_value(value: str | None) -> str:
        if value is None:
            return _NULL_PARTITION_VALUE
        return _CHARS_TO_ESCAPE.sub(lambda match: f"%{ord(match.group()):02X}", value)

    return "/".join(
        f"{key}={escape_value(value)}" for key, value in zip(keys, partition)
    )


def parse_partition_path(keys: Sequence[str], path: str) -> Partition:
    """Parse partition values from the trailing ``key=value`` segments of ``path``."""
    values = [part.partition("=")[2] for part in path.split("/")[-len(keys) :]]
    return tuple(
        None if value == _NULL_PARTITION_VALUE else unquote(value) for value in values
    )


def partition_columns(keys: Sequence[str]) -> list[Column]:
    """Return the partition keys as string columns, mapping empty values to null as Spark does."""
    return [nullif(col(key).cast("string"), lit("")).alias(key) for key in keys]


def count_rows_by_partition(df: DataFrame, keys: Sequence[str]) -> dict[Partition, int]:
    """Return the row count of each partition in ``df``."""
    counts = df.groupBy(*partition_columns(keys)).agg(F.count("*")).collect()
    return {tuple(row[:-1]): row[-1] for row in counts}


def partition_filter(keys: Sequence[str], partitions: Iterable[Partition]) -> Column:
    """Build a predicate matching ``partitions``, using only the keys to allow partition pruning."""
    partitions = list(partitions)
    if not partitions:
        return lit(False)
    conditions = [
        f"{_partition_label_sql(keys)} IN ({_listed(map(_partition_label, partitions))})"
    ]
    # These predicates are redundant, but simple enough for metastore partition pruning.
    for key, values in zip(keys, zip(*partitions)):
        if all(value and value.isdecimal() for value in values):
            conditions.append(f"`{key}` IN ({_listed(sorted(set(values)))})")
    return expr(" AND ".join(conditions))


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebalance a write of unknown size, keeping small partitions whole and splitting skewed ones."""
    return df.hint("rebalance", *keys) if keys else df


def repartition_for_write(
    df: DataFrame,
    keys: Sequence[str],
    counts: Mapping[Partition, int],
    rows_per_file: int,
) -> DataFrame:
    """Repartition file-backed ``df`` to write ``ceil(count / rows_per_file)`` files per partition."""
    file_counts = {
        _partition_label(partition): math.ceil(count / rows_per_file)
        for partition, count in counts.items()
        if count > rows_per_file
    }
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        min(parallelism, len(counts)), math.ceil(sum(counts.values()) / rows_per_file)
    )
    task_hash = F.hash(*keys).cast("bigint")
    if file_counts:
        num_files = from_json(lit(json.dumps(file_counts)), "map<string, int>")[
            expr(_partition_label_sql(keys))
        ]
        # Salt by source file position, which splits even duplicate rows and is stable on retries.
        position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
        task_hash += pmod(position_hash, coalesce(num_files, lit(1)))
    return df.repartitionById(num_tasks, pmod(task_hash, lit(num_tasks)).cast("int"))


def covering_prefixes(
    selected: Collection[Partition], existing: Collection[Partition]
) -> list[Partition]:
    """Return the shortest key prefixes that match all of ``selected`` and no other partition."""
    excluded = {
        prefix for other in set(existing) - set(selected) for prefix in _prefixes(other)
    }
    shortest = {
        next(p for p in _prefixes(partition) if p not in excluded)
        for partition in selected
    }
    return sorted(shortest, key=_partition_label)


def _listed(values: Iterable[str]) -> str:
    return ", ".join(map(quoted, values))


def _prefixes(partition: Partition) -> list[Partition]:
    return [partition[:length] for length in range(1, len(partition) + 1)]


def _partition_label_sql(keys: Sequence[str]) -> str:
    values = ", ".join(f"coalesce(string(`{key}`), '')" for key in keys)
    return f"concat_ws({quoted(_SEPARATOR)}, {values})"


def _partition_label(partition: Partition) -> str:
    return _SEPARATOR.join(value or "" for value in partition)
