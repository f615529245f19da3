"""File stream sources and the base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from eventlake import events
from eventlake.session import settings, get_shuffle_partitions
from eventlake.sources import raw_zone
from eventlake.storage import files

STREAM_SETTINGS = {
    # RocksDB keeps state on disk, whereas the default state store holds all of it on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Gzip is not splittable, so parsing a file above this size would create a straggler task.
LARGE_FILE_BYTES = 32 * 2**20

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_ADAPTIVE = "spark.sql.adaptive.enabled"


def read_line_stream(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    large_file: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Stream the gzip files that arrive under ``folder``, one row per ``line``.

    ``archive_hour`` is the delivery hour, if the file name or raw zone path contains one. Lines of
    files larger than ``large_file`` bytes are repartitioned round-robin to the default parallelism
    or the shuffle partition count, whichever is greater. Smaller files are not shuffled.
    """
    archive_hour = raw_zone.delivery_hour(col("_metadata.file_path")).alias(
        "archive_hour"
    )
    text_df = _build_stream_reader(spark, files_per_batch).text(folder)
    is_large = col("_metadata.file_size") > large_file
    small_files_df, large_files_df = (
        text_df.filter(size_filter).select(col("value").alias("line"), archive_hour)
        for size_filter in (~is_large, is_large)
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return small_files_df.union(large_files_df.repartition(num_partitions))


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive under ``folder``."""
    return _build_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)


class StreamJob(ABC):
    """Base class for jobs that incrementally update a stored result from a stream of nested events.

    Checkpoints are stored with the result in ``folder``, since neither is usable without the other.
    """

    # The fields the job reads, as keys of ``events.FIELDS``.
    fields: tuple[str, ...]

    # Event type prefilter, for jobs selective enough to skip parsing most lines.
    only_types: tuple[str, ...] = ()

    # Overrides the state store partition count, for jobs whose state is known to be small.
    state_partitions: int | None = None

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, nested_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the job's stream writers, ready to start and keyed by output name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse ``read_line_stream`` output into nested events with the fields the job needs."""
        if self.only_types:
            lines_df = lines_df.filter(events.may_have_event_type(*self.only_types))
        return events.parse_lines(lines_df, self.fields, keep=["archive_hour"])

    def start(
        self,
        nested_df: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> list[StreamingQuery]:
        """Resume from the last checkpoint, triggering at ``interval`` or until input is exhausted.

        Every state store partition adds overhead to each micro-batch, even if nearly empty. The
        count is fixed on the first start and defaults to the session's shuffle partition count.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writers = self.writers(nested_df)
        num_partitions = (
            self.state_partitions
            or state_partitions
            or get_shuffle_partitions(self.spark)
        )
        with settings(
            self.spark, STREAM_SETTINGS | {_SHUFFLE_PARTITIONS: str(num_partitions)}
        ):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=files.join(self.folder, "_checkpoints", name)
                )
                for name, writer in writers.items()
            ]

    def run(
        self,
        nested_df: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> None:
        """Start the queries and await termination. If one fails, the others are stopped."""
        queries = self.start(nested_df, interval, state_partitions)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()


def for_each_batch(
    df: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that passes each batch and its ID to ``handler``, which must be idempotent."""
    # Stateful streams override these settings, but `handler` runs regular batch jobs.
    spark = df.sparkSession
    batch_conf = {key: spark.conf.get(key) for key in (_SHUFFLE_PARTITIONS, _ADAPTIVE)}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with settings(batch_df.sparkSession, batch_conf):
            handler(batch_df, batch_id)

    return df.writeStream.foreachBatch(process_batch)


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark ignores files a week older than the newest, such as ones copied in late.
    reader = spark.readStream.options(recursiveFileLookup="true", maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
