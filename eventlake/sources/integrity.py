"""Streaming integrity checks and decompression for gzip archives.

Each task holds only one chunk in memory at a time, so archives can be of any size.
"""

import hashlib
import math
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlake.shipping import ship_library
from eventlake.sources.stores import StoreRegistry

OK, EMPTY, DAMAGED = "ok", "empty", "damaged"

HEALTH_COLUMNS = (
    "status string, file_size bigint, sha256 string,"
    " line_count bigint, byte_count bigint, has_mark boolean"
)

FILES_PER_TASK = 16
UNPACKED_CHUNK_BYTES = 4 << 20

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_MARKED_LINE = "\n\ufeff".encode()


class TruncatedArchiveError(zlib.error):
    """Raised when an archive ends prematurely but is valid up to that point."""


class ArchiveHealth(NamedTuple):
    """Result of an archive integrity check.

    ``status`` is empty for a zero-byte file, damaged if decompression fails, and otherwise ok.
    ``line_count`` and the uncompressed ``byte_count`` are only set when it is ok. ``has_mark``
    means a line starts with a BOM (U+FEFF), which Spark's readers strip at the start of a file.
    """

    status: str
    file_size: int
    sha256: str
    line_count: int | None = None
    byte_count: int | None = None
    has_mark: bool = False


def archive_health(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Check each gzip file and return its ``location`` and ``ArchiveHealth`` fields."""
    check_file = partial(_check_file, StoreRegistry.holding(spark, locations))
    return for_each_file(
        manifest(spark, locations), check_file, f"location string, {HEALTH_COLUMNS}"
    )


def read_lines_with_bom(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Read ``location`` and ``line`` from gzip files as Spark does, but preserve a leading BOM."""
    read_file = partial(_split, StoreRegistry.holding(spark, locations))
    lines_df = for_each_file(
        manifest(spark, locations), read_file, "location string, line binary"
    )
    return lines_df.withColumn("line", col("line").cast("string"))


def salvage_truncated_lines(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Recover ``location``, file ``sha256``, ``line_no`` and ``line`` from truncated gzip files.

    Only lines ending in a line break are returned, numbered from 1. Other files yield no rows:
    intact files need no recovery, and altered bytes can corrupt the text long before an error is
    detected. Truncated files are therefore streamed twice, first to rule out these cases.
    """
    salvage_file = partial(_salvage_file, StoreRegistry.holding(spark, locations))
    columns = "location string, sha256 string, line_no bigint, line binary"
    lines_df = for_each_file(manifest(spark, locations), salvage_file, columns)
    return lines_df.withColumn("line", col("line").cast("string"))


def manifest(
    spark: SparkSession, locations: Sequence[str], **further: Sequence[str]
) -> DataFrame:
    """Build a DataFrame with one row per ``location``, partitioned round-robin.

    List large files first so that they are assigned to different tasks.
    """
    data = {"location": locations} | further
    table = pa.table(
        {name: pa.array(values, pa.string()) for name, values in data.items()}
    )
    parallelism = spark.sparkContext.defaultParallelism
    num_tasks = max(
        1, min(len(locations), parallelism), math.ceil(len(locations) / FILES_PER_TASK)
    )
    partition_ids = pa.array([i % num_tasks for i in range(len(locations))], pa.int32())
    manifest_df = spark.createDataFrame(table.append_column("task", partition_ids))
    return manifest_df.repartitionById(num_tasks, "task").drop("task")


def for_each_file(
    manifest_df: DataFrame,
    process_file: Callable[..., Iterable[Sequence[tuple]]],
    columns: str,
) -> DataFrame:
    """Call ``process_file`` with each manifest row as kwargs. It must yield lists of rows."""
    ship_library(manifest_df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                for rows in filter(None, process_file(**entry)):
                    yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)

    return manifest_df.mapInArrow(process_batches, columns)


def check_archive(chunks: Iterable[bytes]) -> ArchiveHealth:
    """Check a streamed archive's integrity, consuming all ``chunks`` even if it is damaged."""
    checksum, size = hashlib.sha256(), 0

    def track_checksum_and_size() -> Iterator[bytes]:
        nonlocal size
        for chunk in chunks:
            checksum.update(chunk)
            size += len(chunk)
            yield chunk

    compressed_chunks = track_checksum_and_size()
    try:
        content_stats = _measure_content(decompress(compressed_chunks))
    except zlib.error:
        for _ in compressed_chunks:
            pass
        return ArchiveHealth(DAMAGED, size, checksum.hexdigest())
    if not size:
        return ArchiveHealth(EMPTY, size, checksum.hexdigest())
    return ArchiveHealth(OK, size, checksum.hexdigest(), *content_stats)


def decompress(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress one or more gzip members, yielding chunks of bounded size.

    Raises ``TruncatedArchiveError`` if the last member is incomplete, and ``zlib.error`` on other
    corruption, such as trailing garbage.
    """
    decompressor = None
    for chunk in chunks:
        while chunk:
            decompressor = decompressor or zlib.decompressobj(_GZIP_FORMAT)
            yield decompressor.decompress(chunk, UNPACKED_CHUNK_BYTES)
            chunk = decompressor.unconsumed_tail
            if decompressor.eof:
                chunk = decompressor.unused_data
                decompressor = None
    if decompressor:
        yield decompressor.flush()
        if not decompressor.eof:
            raise TruncatedArchiveError("The archive breaks off.")


def iter_line_batches(
    chunks: Iterable[bytes], may_break_off: bool = False
) -> Iterator[list[bytes]]:
    """Yield an archive's lines in batches, one per decompressed chunk.

    With ``may_break_off``, a truncated archive ends at its last complete line instead of raising.
    """
    # Buffer each chunk's last line, since the next chunk may continue it or complete its CRLF.
    remainder = b""
    try:
        for chunk in decompress(chunks):
            *lines, remainder = (remainder + chunk).splitlines(keepends=True) or [b""]
            yield [line.rstrip(b"\r\n") for line in lines]
    except TruncatedArchiveError:
        if not may_break_off:
            raise
        remainder = remainder if remainder.endswith((b"\r", b"\n")) else b""
    yield remainder.splitlines()


def _measure_content(chunks: Iterable[bytes]) -> tuple[int, int, bool]:
    newline_count = size = 0
    has_bom = False
    tail = b"\n"
    overlap = len(_MARKED_LINE) - 1
    for chunk in chunks:
        newline_count = newline_count + chunk.count(b"\n")
        size = size + len(chunk)
        has_bom = (
            has_bom or _MARKED_LINE in tail + chunk[:overlap] or _MARKED_LINE in chunk
        )
        tail = (tail + chunk[-overlap:])[-overlap:]
    return newline_count + (not tail.endswith(b"\n")), size, has_bom


def _check_file(stores: StoreRegistry, location: str) -> Iterator[list[tuple]]:
    yield [(location, *check_archive(stores.read(location)))]


def _checksum_if_truncated(chunks: Iterable[bytes]) -> str | None:
    checksum = hashlib.sha256()

    def track_checksum() -> Iterator[bytes]:
        for chunk in chunks:
            checksum.update(chunk)
            yield chunk

    try:
        for _ in decompress(track_checksum()):
            pass
    except zlib.error as exc:
        return checksum.hexdigest() if isinstance(exc, TruncatedArchiveError) else None
    return None


def _salvage_file(stores: StoreRegistry, location: str) -> Iterator[list[tuple]]:
    if sha256 := _checksum_if_truncated(stores.read(location)):
        line_numbers = count(1)
        for lines in iter_line_batches(stores.read(location), may_break_off=True):
            yield [(location, sha256, next(line_numbers), line) for line in lines]


def _split(stores: StoreRegistry, location: str) -> Iterator[list[tuple]]:
    for lines in iter_line_batches(stores.read(location)):
        yield [(location, line) for line in lines]
