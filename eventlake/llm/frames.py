"""DataFrame helpers shared by the operators. All of them run entirely in the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
    xxhash64,
)

from eventlake.operators.joins import lookup
from eventlake.scratch import materialize
from eventlake.session import settings, get_shuffle_partitions

STORED_STEP_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}
COPIES_PER_CHUNK = 10_000

# ``monotonically_increasing_id`` uses this many low bits for the row, with the partition id above.
PARTITION_SHIFT = 33


def stored(rows: DataFrame) -> DataFrame:
    """Materialize text-heavy ``rows`` with zstd compression and a capped Arrow batch size."""
    with settings(rows.sparkSession, STORED_STEP_SETTINGS):
        return materialize(rows)


def columns_except(rows: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the columns of ``rows`` that are not in ``names``, ignoring case as Spark does."""
    excluded = {name.lower() for name in names}
    return [name for name in rows.columns if name.lower() not in excluded]


def unpack_row(packed: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand the ``row`` struct and append ``extra_cols``, dropping fields with the same names."""
    row_cols = columns_except(packed.select("row.*"), extra_cols)
    return packed.select(
        *[col("row")[name].alias(name) for name in row_cols], *extra_cols
    )


def attach(
    rows: DataFrame, key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the columns of ``lookup_df``, which has one row per ``key``. ``rows`` may be skewed."""
    packed = rows.select(struct("*").alias("row"), key.alias("key"))
    return unpack_row(
        lookup(packed, lookup_df, ["key"], how), *columns_except(lookup_df, ["key"])
    )


def digest(text: Column | str) -> Column:
    """Return a 128-bit hash to shuffle in place of the full text."""
    return unhex(substring(sha2(text, 256), 1, 32))


def is_valid_vector(vector_col: str) -> Column:
    """Check that a vector is non-null, non-zero and has only finite components."""
    is_finite = forall(vector_col, lambda value: F.abs(value) < float("inf"))
    return coalesce(
        is_finite & exists(vector_col, lambda value: value != 0), lit(False)
    )


def with_random_keys(rows: DataFrame, seed: int) -> DataFrame:
    """Pack each row into a ``row`` struct and add ``lot``, a uniform 64-bit hash of its content.

    Keys depend only on the rows and the seed, so they are deterministic across task retries.
    Duplicate rows are numbered first so that they get different keys and do not cluster together.
    """
    hash_cols = [
        col("row")[name].cast("string") if "map<" in dtype else col("row")[name]
        for name, dtype in rows.dtypes
    ]
    packed = rows.select(struct("*").alias("row"))
    duplicates = packed.groupBy(xxhash64(*hash_cols)).count().filter(col("count") > 1)
    numbered = packed.withColumn("copy", lit(0).cast("bigint"))
    if not duplicates.isEmpty():
        numbered = _number_duplicates(packed)
    return numbered.select("row", xxhash64(lit(seed), "copy", *hash_cols).alias("lot"))


def with_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``place``, a zero-based row number within each key. Scales to heavily skewed keys.

    Rows are globally sorted and materialized. A key's row numbers within each partition are then
    offset by that key's row count in the preceding partitions.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    sorted_df = rows.repartitionByRange(
        num_partitions, *keys, *order
    ).sortWithinPartitions(*keys, *order)
    numbered = stored(sorted_df.withColumn("place", monotonically_increasing_id()))
    numbered = numbered.withColumn("stretch", shiftright("place", PARTITION_SHIFT))
    preceding = F.sum("length").over(
        Window.partitionBy(*keys).orderBy("stretch")
    ) - col("length")
    offsets = (
        numbered.groupBy(*keys, "stretch")
        .agg(count("*").alias("length"), F.min("place").alias("first"))
        .select(*keys, "stretch", (preceding - col("first")).alias("shift"))
    )
    joined = lookup(numbered, stored(offsets), [*keys, "stretch"])
    return joined.withColumn("place", col("place") + col("shift")).drop(
        "stretch", "shift"
    )


def _number_duplicates(packed: DataFrame) -> DataFrame:
    """Count identical rows and explode into numbered copies, chunking large groups across tasks."""
    last_copy = col("count") - 1
    starts = sequence(
        lit(0).cast("bigint"), last_copy, lit(COPIES_PER_CHUNK).cast("bigint")
    )
    chunks = packed.groupBy("row").count().withColumn("first", explode(starts))
    partitioned = chunks.repartition(get_shuffle_partitions(packed.sparkSession))
    copy_numbers = sequence(
        "first", least(last_copy, col("first") + COPIES_PER_CHUNK - 1)
    )
    return partitioned.select("row", explode(copy_numbers).alias("copy"))
