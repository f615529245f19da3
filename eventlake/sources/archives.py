"""Naming, reading and exporting of hourly archive files."""

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    regexp_extract,
    spark_partition_id,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from eventlake import scratch
from eventlake.functions import times
from eventlake.operators.json_lines import with_parsed_json
from eventlake.session import settings
from eventlake.storage import columns, files
from eventlake.storage.base import WRITE_SETTINGS

# Archive names look like 2024-01-02-7.json.gz: month and day are zero-padded, the hour is not.
_NAME = r"\A(?!0000)(\d{4}-\d\d-\d\d)-(\d|1\d|2[0-3])\.json\.gz\z"

# Names that are valid on any filesystem and that Spark reads as gzip. Exports hex-encode the rest.
_PORTABLE = r"\A(?!hex-)[0-9A-Za-z][\w.-]*\.gz\z"
_IN_HEX = r"\Ahex-((?:[0-9A-F]{2})*)\.gz\z"

MIN_LARGE_FILE = 4 * 2**20
LINES_PER_RUN = 8_192

_READ_OPTIONS = {"recursiveFileLookup": "true", "ignoreCorruptFiles": "false"}


def archive_name(day: Column, hour: Column) -> Column:
    """Build the archive file name for a date and hour."""
    return concat(day.cast("string"), lit("-"), hour.cast("string"), lit(".json.gz"))


def archive_day(name: Column | str) -> Column:
    """The date in an archive's name; null if the name is not an archive's."""
    return nullif(regexp_extract(name, _NAME, 1), lit("")).try_cast("date")


def archive_hour(name: Column | str) -> Column:
    """Extract the hour of day from an archive name."""
    return nullif(regexp_extract(name, _NAME, 2), lit("")).cast("int")


def archive_start(name: Column | str) -> Column:
    """The start of the hour in an archive's name; null if the name is not an archive's."""
    return times.make_utc_timestamp(archive_day(name), archive_hour(name))


def start_in_name(name: str) -> datetime | None:
    """Parse an archive name to a naive UTC datetime; the Python equivalent of ``archive_start``."""
    match = re.fullmatch(_NAME.removesuffix(r"\z"), name, re.ASCII)
    try:
        return (
            datetime.strptime("-".join(match.groups()), "%Y-%m-%d-%H")
            if match
            else None
        )
    except ValueError:
        return None


def read_lines(
    spark: SparkSession, source: str | Sequence[str], missing_ok: bool = False
) -> DataFrame:
    """Read each ``line`` from the given directories or globs, with its file path, name and size.

    A source that matches nothing is usually a typo, so it raises unless ``missing_ok`` is set.
    Corrupt files fail the read regardless of session settings, since partial data would look
    complete. A byte order mark (BOM, U+FEFF) at the start of a file is stripped, as JSON allows.
    """
    text_df = _open(spark, "text", source, missing_ok)
    metadata_cols = [
        f"_metadata.{name}" for name in ("file_path", "file_name", "file_size")
    ]
    return text_df.select(col("value").alias("line"), *metadata_cols)


def list_file_sizes(
    spark: SparkSession, source: str | Sequence[str], missing_ok: bool = False
) -> dict[str, int]:
    """Map each ``read_lines`` input file to its byte size, largest first, without opening it."""
    files_df = _open(spark, "binaryFile", source, missing_ok)
    # Zero-byte files are listed as inputs but produce no row.
    sizes = dict.fromkeys(files.list_input_files(files_df), 0) | dict(
        files_df["path", "length"].collect()
    )
    return dict(sorted(sizes.items(), key=lambda entry: -entry[1]))


def list_file_metadata(spark: SparkSession, source: str) -> DataFrame:
    """List each non-empty file's ``location``, ``file_size`` and ``modified`` from its metadata."""
    files_df = _open(spark, "binaryFile", source, missing_ok=False)
    return files_df["path", "length", "modificationTime"].toDF(
        "location", "file_size", "modified"
    )


def read_balanced(
    spark: SparkSession, source: str | Sequence[str], missing_ok: bool = False
) -> DataFrame:
    """Read lines and apply ``repartition_large_files``. Use when processing outweighs reading."""
    return repartition_large_files(read_lines(spark, source, missing_ok))


def repartition_large_files(lines: DataFrame) -> DataFrame:
    """Repartition the lines of gzip files that are much larger than the average input per core.

    Gzip is not splittable, so a high-volume hour or a single-hour job would run as one straggler
    task. After repartitioning, that task only decompresses, which is several times faster than
    parsing. Lines from other files are not shuffled.
    """
    threshold = _large_file_threshold(lines)
    if threshold is None:
        return lines
    is_large = (col("file_size") > threshold) & col("file_name").endswith(".gz")
    return lines.filter(~is_large).union(_repartition_lines(lines.filter(is_large)))


def read_json(
    spark: SparkSession, source: str, schema: StructType | None = None
) -> DataFrame:
    """Read nested events with Spark's JSON reader, for exploring files with an unknown schema.

    If no schema is given, it is inferred from all lines in an extra pass. A malformed line becomes
    a row of nulls, at least from the parse error onward. Empty input yields no inferred columns.

    Gzip files above the ``repartition_large_files`` threshold are decompressed once into scratch
    part files, so both passes can use all cores. Other files are read in place.
    """
    paths = _split_large_files(spark, source)
    if schema is None and not paths:
        schema = StructType()
    return spark.read.options(**_READ_OPTIONS, mode="PERMISSIVE").json(
        paths, schema=schema
    )


def read_objects(spark: SparkSession, source: str, known: StructType) -> DataFrame:
    """Read JSON for ingestion with stable types, keeping only lines that are one complete object.

    Fields in the ``known`` schema keep their types and are present even if no line contains them.
    Other fields are inferred if they have at least one non-null value.
    """
    paths = _split_large_files(spark, source)
    schema = known
    if paths:
        inferred_df = spark.read.options(**_READ_OPTIONS).json(
            paths, dropFieldIfAllNull=True
        )
        corrupt_record_col = spark.conf.get("spark.sql.columnNameOfCorruptRecord")
        schema = columns.merge_schemas(
            known, inferred_df.drop(corrupt_record_col).schema
        ).schema
    parsed_df = with_parsed_json(read_lines(spark, paths), schema, "object")
    return parsed_df.filter(isnotnull("object")).select("object.*")


def export_archives(lines: DataFrame, folder: str) -> list[str]:
    """Rebuild the source archives from a DataFrame of ``line_id``, ``file_name`` and ``line``.

    Each archive is a single gzip stream, so it is written by one task. Returns the output paths
    sorted by name.
    """
    spark = lines.sparkSession
    name = col("file_name")
    hex_name = concat(lit("hex-"), F.hex(name), lit(".gz"))
    staging_dir = files.join(folder, f"_parts-{files.generate_unique_name()}")
    sorted_df = (
        lines.withColumn(
            "file_name", when(name.rlike(_PORTABLE), name).otherwise(hex_name)
        )
        .repartition("file_name")
        .sortWithinPartitions("file_name", "line_id")
        .select("line", "file_name")
    )
    options = {
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "maxRecordsPerFile": 0,
    }
    with settings(spark, WRITE_SETTINGS):
        sorted_df.write.options(**options).partitionBy("file_name").text(staging_dir)
    target_paths = {
        part_file: files.join(
            folder, part_file.split("/")[-2].removeprefix("file_name=")
        )
        for part_file in files.glob_paths(
            spark, files.literal(staging_dir) + "/file_name=*/part-*"
        )
    }
    files.move_all(spark, target_paths)
    files.remove_working_folder(spark, staging_dir)
    return list(target_paths.values())


def original_file_name(name: Column) -> Column:
    """Recover the original ``file_name`` by reversing any hex encoding from ``export_archives``."""
    decoded = unhex(regexp_extract(name, _IN_HEX, 1)).cast("string")
    return when(name.rlike(_IN_HEX), decoded).otherwise(name)


def _open(
    spark: SparkSession, file_format: str, source: str | Sequence[str], missing_ok: bool
) -> DataFrame:
    paths = []
    for pattern in [source] if isinstance(source, str) else source:
        if missing_ok or "*" in pattern:
            paths += files.glob_visible_paths(spark, pattern) or (
                [] if missing_ok else [pattern]
            )
        else:
            paths.append(pattern)
    return spark.read.load(paths, file_format, **_READ_OPTIONS)


def _large_file_threshold(lines: DataFrame) -> int | None:
    """Return the maximum file size for one task, or None if the total input does not exceed it."""
    total = files.input_size(lines)
    threshold = max(
        2 * total // lines.sparkSession.sparkContext.defaultParallelism, MIN_LARGE_FILE
    )
    return threshold if total > threshold else None


def _repartition_lines(lines: DataFrame) -> DataFrame:
    num_partitions = lines.sparkSession.sparkContext.defaultParallelism
    # Consecutive lines share a batch ID that is deterministic across retries, so no sort is needed.
    batch_id = (
        floor(monotonically_increasing_id() / LINES_PER_RUN) + spark_partition_id()
    )
    return lines.repartitionById(
        num_partitions, pmod(batch_id, lit(num_partitions)).cast("int")
    )


def _split_large_files(spark: SparkSession, source: str) -> list[str]:
    """Split oversized gzip files into scratch parts and return globs covering all of ``source``."""
    lines = read_lines(spark, source)
    threshold = _large_file_threshold(lines)
    sizes = {} if threshold is None else list_file_sizes(spark, source)
    large_files = {
        file
        for file, size in sizes.items()
        if size > threshold and file.endswith(".gz")
    }
    if not large_files:
        return (
            files.glob_visible_paths(spark, source) if files.input_size(lines) else []
        )
    parts_dir = scratch.new_scratch_folder(spark, "lines")
    repartitioned_df = _repartition_lines(
        read_lines(spark, list(map(files.literal, large_files)))
    )
    with settings(spark, scratch.MATERIALIZE_SETTINGS):
        repartitioned_df.select("line").write.text(parts_dir, compression="snappy")
    return [files.literal(path) for path in (parts_dir, *sizes.keys() - large_files)]
