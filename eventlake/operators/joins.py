"""Joins that stay parallel when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from eventlake.session import get_shuffle_partitions

TILE_ROWS = 1_000


def lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join a possibly skewed ``df`` to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle, which is not the case for an aggregate joined on its own grouping key. The null-safe
    condition hashes differently from any grouping, so skew join optimization is always available.
    Spark still broadcasts ``lookup_df`` when its runtime size allows.
    """
    key_aliases = {key: f"_other_{key}" for key in join_keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def tiled_join(
    left: DataFrame, right: DataFrame, join_key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join two DataFrames whose join key is skewed on both sides.

    A key that is hot on both sides has far more output than input rows, which AQE cannot predict.
    Each side of a key is salted into blocks of about ``tile_rows`` rows, and each pair of left and
    right blocks is joined independently. ``join_key`` must be the only column the sides share.
    """
    block_counts = (
        left.select(join_key, lit(True).alias("_is_left"))
        .union(right.select(join_key, lit(False)))
        .groupBy(join_key)
        .agg(
            ceil(count_if("_is_left") / tile_rows).alias("_left_blocks"),
            ceil(count_if(~col("_is_left")) / tile_rows).alias("_right_blocks"),
        )
        .filter(
            col(join_key).isNotNull() & (least("_left_blocks", "_right_blocks") > 0)
        )
    )
    tile_keys = [join_key, "_left_block", "_right_block"]

    def partition_by_tile(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            lookup(df, block_counts, [join_key])
            .select(
                *df.columns,
                pmod(xxhash64(*df.columns), f"_{side}_blocks").alias(f"_{side}_block"),
                _explode_range(col(f"_{other_side}_blocks")).alias(
                    f"_{other_side}_block"
                ),
            )
            .repartition(get_shuffle_partitions(df.sparkSession), *tile_keys)
        )

    joined = partition_by_tile(left, "left", "right").join(
        partition_by_tile(right, "right", "left"), tile_keys
    )
    return joined.drop("_left_block", "_right_block")


def _explode_range(stop: Column) -> Column:
    return explode(sequence(lit(0).cast("bigint"), stop - 1))
