"""Top-N, deduplication and ranking operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, first, lit, pmod, struct, xxhash64

from eventlake.operators.joins import lookup

RANK_SHARDS = 256


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key, numbered from 1 in ``place``.

    Spark pushes limits of up to 1,000 below the shuffle, so each task shuffles at most that many
    rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def get_latest_rows(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key."""
    return top_n_per_key(df, keys, [desc(version_col)], 1).drop("place")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, like ``dropDuplicates``, but aggregate wide rows as a single struct."""
    value_cols = [name for name in df.columns if name not in keys]
    if not value_cols:
        return df.distinct()
    deduplicated = df.groupBy(*keys).agg(first(struct(*value_cols)).alias("_rest"))
    return deduplicated.select(*keys, "_rest.*")


def rank_by_count(
    df: DataFrame, count_col: str, id_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``rank`` within each key by descending ``count_col``, computed in parallel.

    Rows are numbered within shards of equal count, then offset by the number of rows in preceding
    shards. Counts that sum to n have at most sqrt(2n) distinct values, so the offset table stays
    small. Ties are broken in an arbitrary but deterministic order.
    """
    shard_keys = [*keys, count_col, "_shard"]
    sharded = df.withColumn("_shard", pmod(xxhash64(id_col), lit(RANK_SHARDS)))
    offset_window = Window.partitionBy(*keys).orderBy(desc(count_col), "_shard")
    offsets = (
        sharded.groupBy(*shard_keys)
        .agg(count("*").alias("_rows"))
        .select(
            *shard_keys,
            (F.sum("_rows").over(offset_window) - col("_rows")).alias("_offset")
        )
    )
    rank_in_shard = F.row_number().over(Window.partitionBy(*shard_keys).orderBy(id_col))
    ranked = lookup(sharded.withColumn("rank", rank_in_shard), offsets, shard_keys)
    return ranked.withColumn("rank", col("rank") + col("_offset")).drop(
        "_shard", "_offset"
    )
