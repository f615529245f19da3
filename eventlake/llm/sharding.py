"""Shuffle a corpus of any size into training shards using only DataFrame functions.

This is a two-pass external shuffle: seeded hashes distribute rows uniformly into buckets that fit
in memory, then each bucket is Fisher-Yates shuffled and written. Both passes are uniform, so the
result is a uniform permutation of all rows, which is split into shards with equal row counts.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    posexplode,
    shuffle,
    struct,
)

from eventlake.llm.frames import stored, unpack_row, with_random_keys

BUCKET_BYTES = 32 << 20

# Cap the bucket count, since each bucket needs its own task and broadcast offset.
MAX_BUCKETS = 1_000_000

# Estimated memory per row, excluding its text.
ROW_OVERHEAD_BYTES = 128


def shuffle_into_shards(
    documents: DataFrame,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it, both zero-based.

    Shard row counts differ by at most one. The result depends on the rows, the seed and
    ``bucket_bytes``, but not on input order or the cluster. Rows with null or empty text are kept,
    and each duplicate row gets its own slot. Empty input produces empty output. A task holds
    several copies of one bucket, so scale ``bucket_bytes`` with executor memory; a 100 TB corpus
    needs about 512 MB.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    row_bytes = coalesce(octet_length("text"), lit(0)) + ROW_OVERHEAD_BYTES
    total_rows, total_bytes = documents.agg(count("*"), F.sum(row_bytes)).first()
    num_buckets = max(1, math.ceil((total_bytes or 0) / bucket_bytes))
    if num_buckets > MAX_BUCKETS:
        raise ValueError(
            f"{total_bytes} bytes need a bucket_bytes above {bucket_bytes}."
        )
    bucket = pmod("lot", lit(num_buckets)).cast("int")
    bucketed = with_random_keys(documents, seed).withColumn("bucket", bucket)
    offset = F.sum("count").over(Window.orderBy("bucket")) - col("count")
    offsets = stored(
        bucketed.groupBy("bucket").count().select("bucket", offset.alias("offset"))
    )
    # F.shuffle uses Fisher-Yates, seeded per partition. Using one bucket per partition and sorting
    # by the random key first keeps the permutation deterministic across task retries.
    permuted = shuffle(
        array_sort(collect_list(struct("lot", "row")), _compare_random_keys), seed
    )
    shuffled = (
        bucketed.repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .agg(permuted.alias("records"))
        .join(broadcast(offsets), "bucket")
        .select("offset", posexplode("records").alias("index", "record"))
        .select("record.row", (col("offset") + col("index")).alias("position"))
    )
    shard = expr(f"position * {num_shards} DIV {max(1, total_rows)}").cast("int")
    shard_start = expr(f"(shard * {total_rows}L + {num_shards - 1}) DIV {num_shards}")
    sharded = shuffled.withColumn("shard", shard).withColumn(
        "slot", col("position") - shard_start
    )
    return unpack_row(sharded, "shard", "slot")


def write_shards(
    documents: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of ``shuffle_into_shards`` as Parquet to a new ``path`` and read it back.

    Within each ``shard=N`` partition, file names and rows are ordered by slot.
    """
    sharded = shuffle_into_shards(documents, num_shards, seed, bucket_bytes)
    sorted_df = sharded.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    reloaded = documents.sparkSession.read.schema(sharded.schema).parquet(path)
    return reloaded.select(*[f"`{name}`" for name in sharded.columns])


def _compare_random_keys(left: Column, right: Column) -> Column:
    return (left["lot"] > right["lot"]).cast("int") - (left["lot"] < right["lot"]).cast(
        "int"
    )
