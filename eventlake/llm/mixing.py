"""Weighted interleaving of sources using Pfair scheduling (Baruah et al., 1996).

Block j (zero-based) of a source with weight w is released at slot floor(j / w) and is due before
slot ceil((j + 1) / w). Assigning each slot to the released block with the earliest deadline meets
every deadline, so after t slots each source's block count differs from w * t by less than one.

With integer weights, the schedule repeats with a *period* equal to their sum. Only one period is
computed, distributed across the cluster; every block's slot is derived from it arithmetically.

Scheduling runs on small per-row sort keys (the ``ticket`` column) rather than on full rows. Each
output partition takes one key range from each source, so a small routing table maps every full row
to its partition.
"""

import math
from collections.abc import Mapping, Sequence
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    ceil,
    coalesce,
    col,
    expr,
    first,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from eventlake.llm import pfair
from eventlake.llm.frames import stored, unpack_row, with_random_keys, with_row_numbers
from eventlake.operators.joins import lookup
from eventlake.session import get_shuffle_partitions

TEMPERATURE = 2.0

# Target average size of an output partition.
PART_BYTES = 128 << 20

# Unused rows are distributed by key range, with this many ranges per partition.
RUNS_PER_PART = 8

# Spark's maximum decimal precision.
EXACT_DIGITS = 38

Weights = Mapping[str | None, float] | DataFrame

DECIMAL_PRECISION = (
    "target_weight",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
)


def compute_temperature_weights(
    documents: DataFrame, temperature: float = TEMPERATURE
) -> DataFrame:
    """Compute a ``weight`` per ``source`` that downsamples large sources and keeps others in full.

    A source with n times the average row count, n > 1, is weighted at n ** (1 / ``temperature``)
    times the average. Null is treated as a regular source.
    """
    source_counts = stored(_sizes(documents))
    avg_count = source_counts.agg(avg("count")).first()[0] or 1.0
    scaled_count = ceil(avg_count * F.pow(col("count") / avg_count, 1 / temperature))
    return source_counts.select("source", least("count", scaled_count).alias("weight"))


def schedule_mixture(
    documents: DataFrame, weights: Weights, block_rows: int = 1, seed: int = 0
) -> DataFrame:
    """Add each row's ``position`` in the mixture: contiguous from 0, or null for unused rows.

    Each ``source`` is put in a seeded random order and split into blocks of ``block_rows``. The
    mixture ends at the first slot whose source has no full block left, so no row is reused and the
    proportions hold throughout. Also adds ``target_weight`` and the row's ``block`` with its
    ``release``, ``deadline`` and ``slot``. Deadline ties are broken by higher weight, then by
    source name. If the period exceeds the total block count, an unused block may have no ``slot``.

    Weights are relative and never rounded. Pass them as a mapping, or as a DataFrame with one row
    of ``source`` and ``weight`` per source; duplicate sources raise an error. The key ``None`` sets
    the weight of null sources. Unweighted sources are not used. A weighted source with no rows
    raises an error unless the whole input is empty, in which case so is the result. Null, empty and
    very long texts each count as one row, and duplicate rows are scheduled separately.

    Rows are returned in mixture order, followed by the unused rows. Full rows are shuffled once, or
    twice if Spark finds the routing table too large to broadcast.
    """
    keyed_rows = _with_random_keys(documents, seed)
    return unpack_row(
        _join_rows_to_schedule(
            keyed_rows, _assign_positions(keyed_rows, weights, block_rows)
        ),
        *DECIMAL_PRECISION,
    )


def mix(
    documents: DataFrame, weights: Weights, block_rows: int = 1, seed: int = 0
) -> DataFrame:
    """Return the rows used by ``schedule_mixture``, in mixture order and with the input columns."""
    keyed_rows = _with_random_keys(documents, seed)
    used_keys = _assign_positions(keyed_rows, weights, block_rows).filter(
        isnotnull("position")
    )
    return _join_rows_to_schedule(keyed_rows, used_keys).select("row.*")


def compute_pfair_slots(shares: Sequence[int]) -> list[list[int]]:
    """Return each share's slots in one period. Deadline ties go to the lower-indexed share."""
    groups = pfair.ShareGroups(shares, [1] * len(shares), sum(shares))
    slots_by_source: list[list[int]] = [[] for _ in shares]
    for source, _, slot in pfair.iter_schedule(
        groups, [0] * len(shares), range(groups.period)
    ):
        slots_by_source[source].append(slot)
    return slots_by_source


def _with_random_keys(documents: DataFrame, seed: int) -> DataFrame:
    """Return each ``row`` with its ``source``, size in ``bytes`` and random 128-bit ``ticket``."""
    # ``lot`` values collide across billions of rows, so a second hash breaks ties.
    row_json = to_json("row")
    return with_random_keys(documents, seed).select(
        "row",
        col("row.source").cast("string").alias("source"),
        octet_length(row_json).alias("bytes"),
        struct("lot", xxhash64(row_json).alias("tie")).alias("ticket"),
    )


def _assign_positions(
    keyed_rows: DataFrame, weights: Weights, block_rows: int
) -> DataFrame:
    """Drop the ``row`` payload and add the schedule columns listed in ``DECIMAL_PRECISION``."""
    if block_rows < 1:
        raise ValueError("A block needs at least one row.")
    spark = keyed_rows.sparkSession
    keys = stored(keyed_rows.drop("row"))
    weighted_sources = _get_weighted_sources(keys, weights, block_rows)
    agg_exprs = [
        F.count("*").alias("size"),
        F.sum("blocks").alias("blocks"),
        F.max("blocks"),
    ]
    weight_stats = weighted_sources.groupBy("weight").agg(*agg_exprs).collect()
    weight_stats.sort(key=lambda row: (-Fraction(row["weight"]), row["weight"]))
    groups = _to_integer_shares(weight_stats)
    members = with_row_numbers(weighted_sources, ["weight"], ["unnamed", "source"])
    sources = stored(
        lookup(
            members, _build_group_table(spark, weight_stats, groups), ["weight"]
        ).select(
            "source",
            "blocks",
            "group",
            "share",
            "size",
            "target_weight",
            col("place").alias("member"),
        )
    )
    # Regardless of the period, some source is exhausted within (total blocks + 1) slots.
    num_slots = min(groups.period, sum(row["blocks"] for row in weight_stats) + 1)
    period_schedule = stored(pfair.build_schedule_table(spark, groups, num_slots))
    first_missing = _with_slots(
        sources.withColumnRenamed("blocks", "block"), period_schedule, groups.period
    )
    end_slot = first_missing.agg(F.min("slot")).first()[0] or 0
    ranked_keys = with_row_numbers(keys, ["source"], ["ticket"])
    blocks = lookup(ranked_keys, sources, ["source"], "left").withColumn(
        "block", expr(f"place DIV {block_rows}")
    )
    period = _decimal_literal(groups.period)
    position = when(
        col("slot") < end_slot, col("slot") * block_rows + col("place") % block_rows
    )
    schedule = _with_slots(blocks, period_schedule, groups.period).withColumns(
        {
            "target_weight": coalesce("target_weight", lit(0.0)),
            "release": _divide_by_share(col("block") * period),
            "deadline": _divide_by_share(
                (col("block") + 1) * period + col("share") - 1
            ),
            "position": position,
        }
    )
    return stored(schedule.select(*keys.columns, *DECIMAL_PRECISION))


def _join_rows_to_schedule(keyed_rows: DataFrame, schedule: DataFrame) -> DataFrame:
    """Attach the full ``row`` to each ``schedule`` entry, partitioned and sorted by position."""
    used_rows, total_rows, total_bytes = schedule.agg(
        F.count("position"), F.count("*"), F.sum("bytes")
    ).first()
    num_partitions = max(
        get_shuffle_partitions(schedule.sparkSession),
        math.ceil((total_bytes or 0) / PART_BYTES),
    )
    partition_rows = max(1, math.ceil(total_rows / num_partitions))
    mixture_partitions, leftover_partitions = (
        math.ceil(count / partition_rows)
        for count in (used_rows, total_rows - used_rows)
    )

    # Bucket ``lot`` into roughly one range per partition, so each bucket matches only a few routes.
    join_bucket = shiftright("ticket.lot", 64 - num_partitions.bit_length()).alias(
        "cell"
    )
    leftover_bucket = shiftright(
        "ticket.lot", 64 - (num_partitions * RUNS_PER_PART).bit_length()
    )
    leftover_partition_id = mixture_partitions + pmod(
        F.hash("source") + leftover_bucket, lit(max(1, leftover_partitions))
    )
    partition_id = (
        coalesce(expr(f"position DIV {partition_rows}"), leftover_partition_id)
        .cast("int")
        .alias("part")
    )
    routes = stored(
        schedule.groupBy(
            "source",
            join_bucket,
            partition_id,
            when(isnull("position"), leftover_bucket).alias("run"),
        )
        .agg(F.min("ticket").alias("first"), F.max("ticket").alias("last"))
        .drop("run")
    )
    in_key_range = col("ticket").between(col("first"), col("last"))
    routed_rows = lookup(
        keyed_rows.select("*", join_bucket), routes, ["source", "cell"]
    ).filter(in_key_range)
    schedule_entries = schedule.select(
        partition_id, "ticket", struct(*DECIMAL_PRECISION).alias("turn")
    )
    # Match rows to schedule entries with a window; a join would shuffle them again by ``ticket``.
    return (
        routed_rows.select("part", "ticket", "row")
        .unionByName(schedule_entries, allowMissingColumns=True)
        .repartitionById(max(1, mixture_partitions + leftover_partitions), "part")
        .withColumn(
            "turn", first("turn", True).over(Window.partitionBy("part", "ticket"))
        )
        .filter(isnotnull("row"))
        .select("row", "turn.*")
        .sortWithinPartitions("position")
    )


def _sizes(df: DataFrame) -> DataFrame:
    return df.groupBy(col("source").cast("string").alias("source")).count()


def _get_weighted_sources(
    documents: DataFrame, weights: Weights, block_rows: int
) -> DataFrame:
    """Return each weighted source's ``weight`` (as an exact string) and full ``blocks`` count."""
    if isinstance(weights, Mapping):
        exact_weights = [Fraction(str(weight)) for weight in weights.values()]
        columns = {
            "source": pa.array(list(weights), pa.string()),
            "weight": pa.array([str(weight) for weight in exact_weights], pa.string()),
            "is_zero": pa.array([weight == 0 for weight in exact_weights], pa.bool_()),
        }
        weights_df = documents.sparkSession.createDataFrame(pa.table(columns)).filter(
            ~col("is_zero")
        )
    else:
        if duplicates := _sizes(weights).filter(col("count") > 1).take(20):
            raise ValueError(
                f"These sources have several weights: {[row[0] for row in duplicates]}"
            )
        weights_df = weights.filter(col("weight") != 0)
    weights_df = weights_df.select(
        *[col(name).cast("string") for name in ("source", "weight")]
    )
    sources = stored(lookup(weights_df, _sizes(documents), ["source"], "left"))
    missing = sources.filter(col("count").isNull()).orderBy("source").take(20)
    if missing and not documents.isEmpty():
        raise ValueError(
            f"These sources have a weight but no rows: {[row[0] for row in missing]}"
        )
    num_blocks = expr(f"coalesce(count, 0) DIV {block_rows}").alias("blocks")
    return sources.select(
        "source", "weight", num_blocks, col("source").isNull().alias("unnamed")
    )


def _to_integer_shares(weight_stats: Sequence[Row]) -> pfair.ShareGroups:
    """Convert the weights to the smallest integers with exactly the same proportions."""
    exact_weights = [Fraction(row["weight"]) for row in weight_stats]
    if any(weight < 0 for weight in exact_weights):
        raise ValueError("Weights cannot be negative.")
    sizes = [row["size"] for row in weight_stats]
    total_weight = sum(weight * size for weight, size in zip(exact_weights, sizes))
    period = math.lcm(
        *[(weight / total_weight).denominator for weight in exact_weights]
    )
    shares = [int(weight / total_weight * period) for weight in exact_weights]
    for share, row in zip(shares, weight_stats):
        max_numerator = (row["max(blocks)"] + 2) * period
        if max_numerator >= 10**EXACT_DIGITS or max_numerator // share >= 2**63:
            raise ValueError(
                "The weights are too fine or too far apart for exact deadlines."
            )
    return pfair.ShareGroups(shares, sizes, period if shares else 0)


def _build_group_table(
    spark: SparkSession, weight_stats: Sequence[Row], groups: pfair.ShareGroups
) -> DataFrame:
    columns = {
        "weight": pa.array([row["weight"] for row in weight_stats], pa.string()),
        "group": pa.array(range(len(weight_stats)), pa.int32()),
        "share": pa.array(map(Decimal, groups.shares), pa.decimal128(EXACT_DIGITS)),
        "size": pa.array(groups.sizes, pa.int64()),
        "target_weight": pa.array(
            [share / groups.period for share in groups.shares], pa.float64()
        ),
    }
    return spark.createDataFrame(pa.table(columns))


def _with_slots(
    blocks: DataFrame, period_schedule: DataFrame, period: int
) -> DataFrame:
    """Add each block's absolute ``slot`` by looking up its turn in the single-period schedule."""
    turn = (col("block") % col("share")).cast("bigint") * col("size") + col("member")
    joined = lookup(
        blocks.withColumn("turn", turn), period_schedule, ["group", "turn"], "left"
    )
    slot = _divide_by_share(col("block")) * _decimal_literal(period) + col("slot")
    return joined.withColumn("slot", slot.cast("bigint"))


def _decimal_literal(value: int) -> Column:
    return lit(str(value)).cast(f"decimal({EXACT_DIGITS}, 0)")


def _divide_by_share(numerator: Column) -> Column:
    return call_function("div", numerator, col("share"))
