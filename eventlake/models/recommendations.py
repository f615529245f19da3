"""Recommend repositories that a user is likely to star next."""

import math
from collections.abc import Iterator
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    lit,
    log,
    sequence,
    sort_array,
    sqrt,
    struct,
)

from eventlake.analytics.stars import stars
from eventlake.functions import times
from eventlake.operators.joins import lookup
from eventlake.operators.ranking import rank_by_count, top_n_per_key
from eventlake.scratch import materialize
from eventlake.session import get_shuffle_partitions
from eventlake.shipping import ship_library

TASTES = 32
FITTING = {"maxIter": 6, "alpha": 10.0, "regParam": 1.0, "seed": 0}
STARS_PER_BLOCK = 1_000_000

# Score bonus for the most popular repository. It matters only when model scores are nearly tied.
POPULARITY_WEIGHT = 1e-3

# Tile size: the number of users and repositories that a task scores at a time.
USERS_PER_BLOCK = 1_000
RANKS_PER_BLOCK = 10_000

# Factor norms are bucketed for sorting, with a relative precision of 1 / LENGTH_STEPS.
LENGTH_STEPS = 100

# Floating-point tolerance on score upper bounds, so that a block with a tie is never pruned.
CEILING_SLACK = 1 + 1e-9

_PAIR = ["user_id", "repository_id"]

Batches = Iterator[pa.RecordBatch]


def recommend(events_df: DataFrame, cutoff: date, count: int = 10) -> DataFrame:
    """Return the top ``count`` repositories that each stargazer had not starred before ``cutoff``.

    Implicit-feedback ALS (Hu et al., 2008) learns user and repository latent factors from all stars
    before the cutoff, in time linear in their number. The result is equivalent to scoring every
    user against every repository; see ``generate_candidates`` for how most pairs are pruned.
    """
    train_stars = stars(events_df).filter(
        col("created_at") < times.make_utc_timestamp(cutoff)
    )
    interactions = materialize(train_stars.select(*_PAIR).distinct())
    scored = generate_candidates(*_with_tastes(interactions), interactions, count)
    top_k = top_n_per_key(scored, ["user_id"], [desc("score"), "repository_id"], count)
    return top_k.select("user_id", "place", "repository_id", "score")


def generate_candidates(
    users: DataFrame, repositories: DataFrame, interactions: DataFrame, count: int
) -> DataFrame:
    """Return each user's top ``count`` unstarred repositories from every block that is not pruned.

    A score is at most the product of the two factor norms plus the popularity bonus, so
    repositories are split into blocks by descending norm. Every user is scored against the first
    block. Their ``last_block`` is the last one whose upper bound reaches their top-k threshold from
    the first block; later blocks can be pruned.
    """
    catalog = _rank_by_factor_norm(repositories)
    entry = struct("place", "repository_id", "bonus", "tastes")
    blocks = catalog.groupBy(expr(f"place DIV {RANKS_PER_BLOCK}").alias("block")).agg(
        sort_array(collect_list(entry)).alias("repositories"),
        F.max("length").alias("length"),
        F.max("bonus").alias("bonus"),
    )
    # Two upper bounds per block: the maximum norm and bonus across it and all later blocks.
    reversed_stats = sorted(
        blocks.select("block", "length", "bonus").collect(), reverse=True
    )
    ceilings = np.maximum.accumulate(np.array(reversed_stats).reshape(-1, 3)[:, 1:])[
        ::-1
    ]
    first_block = (
        catalog.filter(col("place") < RANKS_PER_BLOCK).toArrow().sort_by("place")
    )

    positions = lookup(
        interactions, catalog.select("repository_id", "place"), ["repository_id"]
    )
    starred = positions.groupBy("user_id").agg(collect_list("place").alias("starred"))
    users = users.select("user_id", "tastes").join(starred, "user_id")
    schema = f"{interactions.schema.toDDL()}, score double"
    partitioned = users.repartition(
        get_shuffle_partitions(users.sparkSession), "user_id"
    )
    ship_library(users.sparkSession)
    score_partition = partial(_score_first_block, count, first_block, ceilings)
    scored = partitioned.mapInArrow(score_partition, f"{schema}, last_block bigint")
    if len(ceilings) <= 1:
        return scored.drop("last_block")
    scored = materialize(scored)
    limits = scored.select("user_id", "last_block").distinct()
    with_limits = users.join(limits, "user_id", "left").fillna(
        {"last_block": len(ceilings) - 1}
    )
    tiles = _build_tiles(with_limits.filter(col("last_block") > 0), blocks)
    return scored.drop("last_block").union(
        tiles.mapInArrow(partial(_score_tiles, count), schema)
    )


def _with_tastes(interactions: DataFrame) -> list[DataFrame]:
    """Fit ALS and return the user and repository DataFrames.

    Each has a ``stars`` count, a ``rank`` by that count and the latent factors in ``tastes``.
    """

    def split_by_side(df: DataFrame) -> list[DataFrame]:
        return [
            df.filter(col("side") == key).withColumnRenamed("id", key) for key in _PAIR
        ]

    star_counts = (
        interactions.unpivot([], _PAIR, "side", "id").groupBy("side", "id").count()
    )
    star_counts = star_counts.withColumnRenamed("count", "stars")
    ranked = materialize(rank_by_count(star_counts, "stars", "id", ["side"]))
    num_blocks = math.ceil(interactions.count() / STARS_PER_BLOCK)
    if not num_blocks:
        return split_by_side(ranked.withColumn("tastes", array(lit(0.0))))
    # ALS requires 32-bit IDs, so use the ranks as IDs.
    ratings = interactions.withColumn("rating", lit(1.0))
    for key, side, name in zip(_PAIR, split_by_side(ranked), ("user", "item")):
        ratings = lookup(
            ratings, side.select(key, col("rank").cast("int").alias(name)), [key]
        )
    als = ALS(rank=TASTES, implicitPrefs=True, **FITTING)
    model = als.setNumBlocks(num_blocks).fit(materialize(ratings))
    user_factors, item_factors = (
        factors.toDF("rank", "tastes").withColumn("side", lit(key))
        for key, factors in zip(_PAIR, (model.userFactors, model.itemFactors))
    )
    return split_by_side(
        materialize(ranked.join(user_factors.union(item_factors), ["side", "rank"]))
    )


def _rank_by_factor_norm(repositories: DataFrame) -> DataFrame:
    """Add each repository's popularity ``bonus``, factor norm (``length``) and rank (``place``)."""
    factors = col("tastes").cast("array<double>")
    norm = sqrt(aggregate(factors, lit(0.0), lambda acc, x: acc + x * x))
    with_norms = repositories.select(
        "repository_id",
        "tastes",
        (POPULARITY_WEIGHT / col("rank")).alias("bonus"),
        norm.alias("length"),
    ).withColumn("step", floor(LENGTH_STEPS * log(col("length") + 1e-12)))
    ranked = rank_by_count(with_norms, "step", "repository_id")
    return materialize(ranked.withColumn("place", col("rank") - 1).drop("rank", "step"))


def _build_tiles(users: DataFrame, blocks: DataFrame) -> DataFrame:
    """Group ``users`` by similar ``last_block`` and join each group to its remaining blocks."""
    ranked = rank_by_count(materialize(users), "last_block", "user_id")
    groups = (
        ranked.withColumn("group", expr(f"(rank - 1) DIV {USERS_PER_BLOCK}"))
        .repartition(get_shuffle_partitions(users.sparkSession), "group")
        .groupBy("group")
        .agg(
            collect_list(struct("user_id", "tastes", "starred")).alias("users"),
            sequence(lit(1).cast("bigint"), F.max("last_block")).alias("visited"),
        )
    )
    group_blocks = groups.select("users", explode("visited").alias("block"))
    repository_blocks = materialize(blocks.select("block", "repositories"))
    return lookup(group_blocks, repository_blocks, ["block"]).drop("block")


def _score_first_block(
    count: int, first: pa.Table, ceilings: np.ndarray, users: Batches
) -> Batches:
    for batch in users:
        repositories = first.to_struct_array().combine_chunks()
        for start in range(0, batch.num_rows, USERS_PER_BLOCK):
            user_block = batch.slice(start, USERS_PER_BLOCK).to_struct_array()
            top_k, user_idx, thresholds = _top_k_in_tile(
                count, user_block, repositories
            )
            norms = np.linalg.norm(_to_factor_matrix(user_block), axis=1, keepdims=True)
            upper_bounds = (norms * ceilings[1:, 0] + ceilings[1:, 1]) * CEILING_SLACK
            yield top_k.append_column(
                "last_block",
                pa.array((upper_bounds >= thresholds).sum(axis=1)[user_idx]),
            )


def _score_tiles(count: int, tiles: Batches) -> Batches:
    for batch in tiles:
        for users, repositories in zip(batch["users"], batch["repositories"]):
            yield _top_k_in_tile(count, users.values, repositories.values)[0]


def _top_k_in_tile(
    count: int, users: pa.StructArray, repositories: pa.StructArray
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return each user's top ``count`` unstarred repositories in a block, including ties.

    Also returns the user index of each row, and the minimum score needed to enter each user's
    top ``count``.
    """
    positions = repositories.field("place").to_numpy()
    starred = users.field("starred")
    scores = _to_factor_matrix(users) @ _to_factor_matrix(repositories).T
    scores += repositories.field("bonus").to_numpy()
    user_idx = np.repeat(np.arange(len(users)), starred.value_lengths().to_numpy())
    item_idx = starred.flatten().to_numpy() - positions[0]
    in_block = (item_idx >= 0) & (item_idx < len(positions))
    scores[user_idx[in_block], item_idx[in_block]] = -np.inf
    thresholds = np.full((len(users), 1), -np.inf)
    kth = len(positions) - max(count, 1)
    if kth >= 0:
        thresholds = np.partition(scores, kth, axis=1)[:, [kth]]
    user_idx, item_idx = np.nonzero((scores >= thresholds) & (scores > -np.inf))
    top_k = {
        "user_id": users.field("user_id").take(user_idx),
        "repository_id": repositories.field("repository_id").take(item_idx),
        "score": scores[user_idx, item_idx],
    }
    return pa.record_batch(top_k), user_idx, thresholds


def _to_factor_matrix(side: pa.StructArray) -> np.ndarray:
    return (
        side.field("tastes")
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(side), -1)
    )
