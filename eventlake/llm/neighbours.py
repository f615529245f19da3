"""Maximum inner product search using one vantage-point tree per shard (Yianilos, 1993).

An extra dimension maps a shard's vectors onto a sphere, where the largest inner product is the
smallest distance and the triangle inequality holds. A subtree is pruned if ``relaxation`` times its
distance lower bound exceeds the current k-th best distance. At 1 the search is exact; above 1, the
k-th neighbour returned is at most that factor further away than the true one.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from eventlake.llm import batches
from eventlake.llm.frames import is_valid_vector, stored
from eventlake.operators.ranking import top_n_per_key
from eventlake.session import get_shuffle_partitions
from eventlake.shipping import ship_library

RELAXATION = 1.5
SHARD_ROWS = 32_768
QUERY_BLOCK_ROWS = 32_768
QUERIES_PER_TRAVERSAL = 1_024
LEAF_ROWS = 256

# Floating-point tolerances, relative to the vector norms.
DISTANCE_TOLERANCE = 1e-6
SCORE_TOLERANCE = 1e-12

RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    relaxation: float = RELAXATION,
    shard_rows: int = SHARD_ROWS,
    query_block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``; a query never matches its own id.
    The score is the double-precision inner product, with ties broken by the smaller id. Null ids
    and null, zero or non-finite vectors are dropped. Rows are deduplicated, and vectors of
    different dimensions are never compared. Components may be arbitrarily large as long as scores
    stay finite. If either input is empty, so is the result.

    Every query block searches every shard, so each shard is shuffled and indexed once per block.
    Blocks are therefore as large as ``query_block_rows`` allows, unless that leaves tasks idle.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1.")
    ship_library(queries.sparkSession)
    queries = _select_valid_vectors(queries)
    candidates = _select_valid_vectors(candidates)
    num_tasks = get_shuffle_partitions(queries.sparkSession)
    num_shards = max(1, math.ceil(candidates.count() / shard_rows))
    num_blocks = count_query_blocks(
        queries.count(), query_block_rows, math.ceil(num_tasks / num_shards)
    )
    group_keys = ["shard", "block", "dimensions"]
    num_partitions = max(num_tasks, min(num_shards * num_blocks, 100_000))

    def partition_vectors(df: DataFrame, shard: Column, block: Column) -> DataFrame:
        bucketed = df.withColumn("shard", shard).withColumn("block", block)
        return bucketed.withColumn("dimensions", size("embedding")).repartition(
            num_partitions, *group_keys
        )

    def search_shard(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not query_table.num_rows or not candidate_table.num_rows:
            return RESULT_SCHEMA.empty_table()
        tree = VantagePointTree(*_extract_ids_and_vectors(candidate_table))
        # Query order affects the traversal, so sort to keep task retries deterministic.
        query_table = query_table.sort_by("vec_id")
        batch_results = (
            tree.search(
                *_extract_ids_and_vectors(
                    query_table.slice(start, QUERIES_PER_TRAVERSAL)
                ),
                k,
                relaxation,
            )
            for start in range(0, query_table.num_rows, QUERIES_PER_TRAVERSAL)
        )
        return pa.concat_tables(
            pa.table(result, schema=RESULT_SCHEMA) for result in batch_results
        )

    query_groups = partition_vectors(
        queries, _explode_buckets(num_shards), _hash_bucket(num_blocks)
    ).groupBy(*group_keys)
    candidate_groups = partition_vectors(
        candidates, _hash_bucket(num_shards), _explode_buckets(num_blocks)
    ).groupBy(*group_keys)
    matches = query_groups.cogroup(candidate_groups).applyInArrow(
        search_shard, from_arrow_schema(RESULT_SCHEMA)
    )
    top_k = top_n_per_key(matches, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def count_query_blocks(num_queries: int, block_rows: int, tasks_per_shard: int) -> int:
    """Return the fewest blocks of ``block_rows`` needed, or more to give each task a traversal."""
    num_traversals = math.ceil(num_queries / QUERIES_PER_TRAVERSAL)
    return max(
        1, math.ceil(num_queries / block_rows), min(num_traversals, tasks_per_shard)
    )


@dataclass(frozen=True)
class _Split:
    """Internal node: a ``vantage`` point and two subtrees with their min and max distance to it."""

    vantage: np.ndarray
    children: list[tuple[float, float, "_Split | np.ndarray"]]


class _TopK:
    """The running top ``k`` scores and ids for each query, best first."""

    def __init__(self, num_queries: int, k: int) -> None:
        self.scores = np.full((num_queries, k), -np.inf)
        self.ids = np.zeros((num_queries, k), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge new candidates, given as three parallel arrays, into the top k."""
        unique_idx = np.unique(query_idx)
        k = self.scores.shape[1]
        query_idx = np.concatenate([np.repeat(unique_idx, k), query_idx])
        ids = np.concatenate([self.ids[unique_idx].ravel(), ids])
        scores = np.concatenate([self.scores[unique_idx].ravel(), scores])
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], unique_idx)[:, None] + np.arange(k)
        ]
        self.ids[unique_idx], self.scores[unique_idx] = ids[top_idx], scores[top_idx]


class VantagePointTree:
    """Index over one shard that searches a batch of queries in a single traversal."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._leaf_rows = leaf_rows
        # Scale before squaring; otherwise one huge component would overflow and mask the others.
        max_abs = np.abs(vectors).max()
        sq_norms = ((vectors / max_abs) ** 2).sum(axis=1)
        self._radius = max_abs * math.sqrt(sq_norms.max())
        extra_dim = np.sqrt(sq_norms.max() - sq_norms)
        self._points = np.column_stack([vectors / max_abs, extra_dim]) / math.sqrt(
            sq_norms.max()
        )
        self._root = self._build(np.argsort(ids, kind="stable"))
        self.comparisons = 0

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float = 1.0,
    ) -> list[np.ndarray]:
        """Return the query ids, neighbour ids and scores of up to ``k`` neighbours per query."""
        max_abs = np.abs(queries).max(axis=1)
        norms = max_abs * np.linalg.norm(queries / max_abs[:, None], axis=1)
        points = np.column_stack([queries / norms[:, None], np.zeros(len(queries))])
        float_info = np.finfo(float)
        top_k = _TopK(len(queries), k)
        scale = np.clip(norms * self._radius, float_info.tiny, float_info.max)

        def visit(node: _Split | np.ndarray, active: np.ndarray) -> None:
            if not isinstance(node, _Split):
                self._scan(node, active, query_ids, queries, scale, top_k)
                return
            distance = _euclidean_distances(points[active], node.vantage)
            lower_bounds = [
                np.maximum(low - distance, distance - high)
                for low, high, _ in node.children
            ]
            # Start with the child nearer to most queries, so each child is visited only once.
            near_child = int(
                np.count_nonzero(lower_bounds[0] <= lower_bounds[1]) * 2 < len(active)
            )
            for child in (near_child, 1 - near_child):
                search_radius = np.sqrt(
                    np.maximum(0, 2 - 2 * top_k.scores[active, -1] / scale[active])
                )
                child_active = active[
                    relaxation * (lower_bounds[child] - DISTANCE_TOLERANCE)
                    <= search_radius
                ]
                if len(child_active):
                    visit(node.children[child][2], child_active)

        visit(self._root, np.arange(len(queries)))
        has_match = top_k.scores > -np.inf
        return [
            np.repeat(query_ids, has_match.sum(axis=1)),
            top_k.ids[has_match],
            top_k.scores[has_match],
        ]

    def _build(self, row_idx: np.ndarray) -> _Split | np.ndarray:
        if len(row_idx) <= self._leaf_rows:
            return row_idx
        points = self._points[row_idx]
        vantage = points[_euclidean_distances(points, points[0]).argmax()].copy()
        distance = _euclidean_distances(points, vantage)
        halves = np.array_split(np.argsort(distance, kind="stable"), 2)
        return _Split(
            vantage,
            [
                (distance[half[0]], distance[half[-1]], self._build(row_idx[half]))
                for half in halves
            ],
        )

    def _scan(
        self,
        leaf: np.ndarray,
        active: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        scale: np.ndarray,
        top_k: _TopK,
    ) -> None:
        """Prefilter with a matrix product, then rescore in a fixed order so equal vectors tie."""
        self.comparisons += len(leaf) * len(active)
        approx_scores = queries[active] @ self._vectors[leaf].T
        approx_scores[query_ids[active, None] == self._ids[leaf]] = -np.inf
        threshold = top_k.scores[active, -1]
        k = top_k.scores.shape[1]
        if len(leaf) > k and np.isinf(threshold).any():
            threshold = np.maximum(
                threshold, np.partition(approx_scores, -k, axis=1)[:, -k]
            )
        query_idx, candidate_idx = np.nonzero(
            approx_scores > (threshold - SCORE_TOLERANCE * scale[active])[:, None]
        )
        query_idx = active[query_idx]
        candidate_idx = leaf[candidate_idx]
        scores = np.zeros(len(query_idx))
        for dimension in range(queries.shape[1]):
            scores += (
                queries[query_idx, dimension] * self._vectors[candidate_idx, dimension]
            )
        top_k.offer(query_idx, self._ids[candidate_idx], scores)


def _euclidean_distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Return Euclidean (chord) distances between points on the unit sphere."""
    return np.sqrt(np.maximum(0, 2 - 2 * (points @ point)))


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.where(col("vec_id").isNotNull() & is_valid_vector("embedding"))
    return stored(valid_df.select(col("vec_id").cast("bigint"), "embedding").distinct())


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1)))


def _extract_ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), batches.to_matrix(
        table["embedding"].combine_chunks()
    )
