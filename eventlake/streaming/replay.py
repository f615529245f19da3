"""Replay stored events through a streaming job to rebuild its result or test it.

The input is moved into the stream's source directory in batches. The job processes each batch and
stops, so every subsequent batch resumes from a checkpoint.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, unix_seconds

from eventlake import events, scratch
from eventlake.sources import archives
from eventlake.storage import files
from eventlake.streaming.base import StreamJob, read_line_stream, read_parquet_stream

DEFAULT_NUM_BATCHES = 3


def replay_archives(
    job: StreamJob,
    downloads: Sequence[DataFrame],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay DataFrames of archive lines as hourly gzip files, in download order."""
    spark = job.spark
    scratch_dir = scratch.new_scratch_folder(job.spark, "replay")
    staged_files = [
        file
        for index, lines_df in enumerate(downloads)
        for file in archives.export_archives(
            lines_df, files.join(scratch_dir, "waiting", str(index))
        )
    ]
    source_dir = files.join(scratch_dir, "inbox")
    files.make_folder(spark, source_dir)
    batch_size = max(1, math.ceil(len(staged_files) / num_batches))
    for offset in range(0, len(staged_files), batch_size):
        batch = staged_files[offset : offset + batch_size]
        files.move_all(
            spark,
            {file: files.join(source_dir, *file.split("/")[-2:]) for file in batch},
        )
        job.run(job.parse(read_line_stream(spark, source_dir)))


def replay_history(
    job: StreamJob, history_df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> None:
    """Replay nested events in ``archive_hour`` order, in batches covering equal time ranges."""
    spark = job.spark
    scratch_dir = scratch.new_scratch_folder(job.spark, "replay")
    archive_ts = unix_seconds("archive_hour")
    min_ts, max_ts = history_df.agg(F.min(archive_ts), F.max(archive_ts)).first()
    if min_ts is None:
        return
    projected_df = history_df.to(
        events.build_raw_schema(job.fields).add("archive_hour", "timestamp")
    )
    batch_index = floor((archive_ts - min_ts) * num_batches / (max_ts - min_ts + 1))
    staging_dir = files.join(scratch_dir, "waiting")
    source_dir = files.join(scratch_dir, "inbox")
    projected_df.withColumn("portion", batch_index).write.partitionBy(
        "portion"
    ).parquet(staging_dir)
    parallelism = spark.sparkContext.defaultParallelism
    for index in range(num_batches):
        partition = f"portion={index}"
        if files.exists(spark, files.join(staging_dir, partition)):
            files.move(
                spark,
                files.join(staging_dir, partition),
                files.join(source_dir, partition),
            )
            job.run(
                read_parquet_stream(spark, source_dir, projected_df.schema),
                state_partitions=parallelism,
            )
