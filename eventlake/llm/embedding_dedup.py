"""Near-duplicate embedding detection using an epsilon grid order join (Böhm et al., 2001).

Unit vectors with a cosine similarity of at least c lie within epsilon = sqrt(2 - 2c) of each other,
as do their projections. Vectors are sorted by cell in a grid of that width over the leading
principal components. The sorted sequence is then self-joined recursively: interval pairs whose
bounding boxes are more than epsilon apart are pruned, and the rest are split. Spark does this down
to the block level, and tasks continue the recursion within each candidate block pair. In leaf
intervals, full vectors are compared only for rows that have a neighbour within epsilon in the
projected space. The pruning produces no false negatives.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
)

from eventlake.llm import batches
from eventlake.llm.batches import Batches, Columns
from eventlake.llm.components import UnionFind, with_component_ids
from eventlake.llm.frames import is_valid_vector, stored, unpack_row, with_row_numbers
from eventlake.operators.joins import lookup
from eventlake.session import get_shuffle_partitions

MIN_COSINE = 0.98
GRID_DIMENSIONS = 8
BLOCK_ROWS = 2_048
LEAF_ROWS = 128
FAN_OUT = 16

# Fraction and minimum number of dimensions used to prefilter candidate pairs.
BOUND_SHARE = 1 / 8
MIN_BOUND_DIMENSIONS = 16

# Tolerance added to epsilon so that rounding errors never prune a matching bounding box.
SLACK = 1e-6


def near_duplicates(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    within: Sequence[str] = (),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows with ``vec_id`` and ``embedding``.

    Two rows are linked if their cosine similarity is at least ``min_cosine`` and their ``within``
    columns are equal and non-null. ``n_links`` counts the other directly linked rows, including
    exact duplicates. ``component_id`` is the smallest id in the connected component, and rows with
    that id are marked ``kept``. A row with a null id or a null, zero or non-finite vector has no
    links and is kept. Vectors of different lengths are never linked. Empty input gives an empty
    result. ``block_rows`` affects only how the work is partitioned.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1.")
    epsilon = math.sqrt(2 - 2 * min_cosine) + SLACK
    is_valid = is_valid_vector("embedding")
    for name in ("vec_id", *within):
        is_valid &= col(name).isNotNull()
    group = struct(F.size("embedding"), *[col(name) for name in within])
    packed = vectors.select(
        struct("*").alias("row"),
        "vec_id",
        "embedding",
        when(is_valid, group).alias("group"),
    )
    distinct = stored(
        packed.filter(col("group").isNotNull())
        .groupBy("group", "embedding")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    )
    axes = compute_principal_axes(distinct)
    sorted_df = _sort_in_grid_order(
        distinct, axes[:, :GRID_DIMENSIONS], epsilon, block_rows
    )
    matches = stored(_join_blocks(sorted_df, axes, min_cosine, epsilon))
    edges = matches.select(col("node").alias("a"), col("root").alias("b"))
    degrees = matches.groupBy("node").agg(F.sum("linked").alias("linked"))
    nodes = with_component_ids(sorted_df.select("node", "first_id"), edges)
    stats = sorted_df.join(nodes.drop("first_id", "label"), "node").join(
        degrees, "node", "left"
    )
    n_links = coalesce("linked", lit(0)) + col("copies") - 1
    stats = stats.select("group", "embedding", n_links.alias("n_links"), "component_id")
    result = (
        lookup(packed, stats, ["group", "embedding"], "left")
        .withColumn("n_links", coalesce("n_links", lit(0)))
        .withColumn("component_id", coalesce("component_id", "vec_id"))
        .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
    )
    return unpack_row(result, "n_links", "component_id", "kept")


def compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the leading principal axes of the normalized, zero-padded vectors, one per column."""
    size = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1

    def sum_second_moments(rows: Batches) -> Iterator[Columns]:
        moments = np.zeros((size + 1, size + 1))
        for batch in rows:
            unit_vectors = _normalize_vectors(batch["embedding"], size)
            augmented = np.column_stack([unit_vectors, np.ones(len(unit_vectors))])
            moments += augmented.T @ augmented
        yield np.flatnonzero(moments), moments[moments != 0]

    embeddings = vectors.select("embedding")
    partial_sums = batches.map_batches(
        embeddings, sum_second_moments, "cell long, sum double"
    )
    table = partial_sums.groupBy("cell").agg(F.sum("sum").alias("sum")).toArrow()
    moments = np.zeros((size + 1, size + 1))
    moments.flat[table["cell"].to_numpy()] = table["sum"].to_numpy()
    moments /= max(1.0, moments[-1, -1])
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    num_axes = max(MIN_BOUND_DIMENSIONS, round(size * BOUND_SHARE))
    return np.linalg.eigh(covariance).eigenvectors[:, ::-1][:, :num_axes]


def _normalize_vectors(vectors: pa.Array, size: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), size))
    has_value = np.arange(size) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _sort_in_grid_order(
    distinct: DataFrame, axes: np.ndarray, epsilon: float, block_rows: int
) -> DataFrame:
    """Add a unique ``node`` id, projected ``point``, grid-order index ``place`` and ``block``."""

    def project(vectors: pa.Array) -> Columns:
        points = _normalize_vectors(vectors, len(axes)) @ axes
        return list(points), list(np.floor(points / epsilon).astype(np.int32))

    added_schema = "point array<double>, cell array<int>"
    projected = batches.with_computed_columns(
        distinct, ["embedding"], added_schema, project
    )
    numbered = with_row_numbers(
        stored(projected), ["group"], ["cell", "first_id"]
    ).drop("cell")
    block = expr(f"place DIV {block_rows}")
    return stored(
        numbered.withColumns({"block": block, "node": monotonically_increasing_id()})
    )


def _join_blocks(
    sorted_df: DataFrame, axes: np.ndarray, min_cosine: float, epsilon: float
) -> DataFrame:
    """Return the link count (``linked``) and union-find ``root`` per node and block pair."""
    member = struct("place", "node", "copies", "embedding")
    sorted_members = sort_array(collect_list(member)).alias("members")
    blocks = sorted_df.groupBy("group", "block").agg(sorted_members)
    pairs = _find_candidate_block_pairs(sorted_df, epsilon)
    for side in ("left", "right"):
        pairs = lookup(
            pairs, blocks.toDF("group", side, f"{side}_members"), ["group", side]
        )
    is_same_block = (col("left") == col("right")).alias("same")
    block_pairs = pairs.select(is_same_block, "left_members", "right_members")
    join_func = partial(_join_block_pairs, axes, min_cosine, epsilon)
    return batches.map_batches(
        block_pairs, join_func, "node long, linked long, root long"
    )


def _find_candidate_block_pairs(sorted_df: DataFrame, epsilon: float) -> DataFrame:
    """Find block pairs (``left`` <= ``right``) by splitting and pruning intervals at each level."""
    last_block, axes = sorted_df.agg(F.max("block"), F.max(F.size("point"))).first()
    axes, spans = range(axes or 1), [1]
    while spans[-1] * FAN_OUT <= (last_block or 0):
        spans.append(spans[-1] * FAN_OUT)
    block_boxes = stored(
        sorted_df.groupBy("group", "block").agg(
            *[F.min(col("point")[axis]).alias(f"low{axis}") for axis in axes],
            *[F.max(col("point")[axis]).alias(f"high{axis}") for axis in axes],
        )
    )
    box = struct(
        *[F.min(f"low{axis}").alias(f"low{axis}") for axis in axes],
        *[F.max(f"high{axis}").alias(f"high{axis}") for axis in axes],
    )
    pairs = block_boxes.select(
        "group", lit(0).alias("left"), lit(0).alias("right")
    ).distinct()
    for span in reversed(spans):
        interval = expr(f"block DIV {span}").alias("interval")
        boxes = block_boxes.groupBy("group", interval).agg(box.alias("box"))
        for side in ("left", "right"):
            first = col(side) * FAN_OUT
            child_pairs = pairs.withColumn(
                side, explode(sequence(first, first + FAN_OUT - 1))
            )
            side_boxes = boxes.withColumnsRenamed(
                {"interval": side, "box": f"{side}_box"}
            )
            pairs = lookup(child_pairs, side_boxes, ["group", side])
        is_near = (col("left") <= col("right")) & (
            _squared_box_distance(axes) <= epsilon**2
        )
        pairs = stored(pairs.filter(is_near).select("group", "left", "right"))
    return pairs.repartition(get_shuffle_partitions(sorted_df.sparkSession))


def _squared_box_distance(axes: range) -> Column:
    left = col("left_box")
    right = col("right_box")
    gaps = [
        greatest(
            lit(0.0),
            left[f"low{axis}"] - right[f"high{axis}"],
            right[f"low{axis}"] - left[f"high{axis}"],
        )
        for axis in axes
    ]
    return sum(gap * gap for gap in gaps)


def _join_block_pairs(
    axes: np.ndarray, min_cosine: float, epsilon: float, pairs: Batches
) -> Iterator[Columns]:
    for batch in pairs:
        for same, left, right in zip(*batch.columns):
            members = (
                left.values
                if same.as_py()
                else pa.concat_arrays([left.values, right.values])
            )
            vectors = members.field("embedding")
            copies = members.field("copies").to_numpy()
            unit = _normalize_vectors(vectors, len(vectors[0]))
            join = IntervalJoin(
                unit, unit @ axes[: unit.shape[1]], copies, min_cosine, epsilon
            )
            join.run(range(len(left)), range(len(members) - len(right), len(members)))
            nodes = members.field("node").to_numpy()
            has_links = join.linked > 0
            yield nodes[has_links], join.linked[has_links], nodes[
                join.forest.roots()[has_links]
            ]


class IntervalJoin:
    """Recursive join over grid-ordered rows that counts links and maintains a spanning forest.

    ``screened`` counts the pairs that pass bounding-box pruning and are prefiltered on their
    projected points. ``comparisons`` counts the remaining pairs, whose full vectors are compared.
    """

    def __init__(
        self,
        unit_vectors: np.ndarray,
        points: np.ndarray,
        copies: np.ndarray,
        min_cosine: float,
        epsilon: float,
    ) -> None:
        self._vectors = unit_vectors
        self._points = points
        self._copies = copies
        self._min_cosine = min_cosine
        self._epsilon = epsilon
        self._boxes: dict[range, tuple[np.ndarray, np.ndarray]] = {}
        self.linked = np.zeros(len(points), np.int64)
        self.forest = UnionFind(len(points))
        self.screened = self.comparisons = 0
        # Two points are within epsilon if their dot product is at least the sum of their limits.
        self._limits = (points**2).sum(axis=1) / 2 - epsilon**2 / 4

    def run(self, left: range, right: range) -> None:
        """Join an interval with itself or with a later one."""
        (left_low, left_high), (right_low, right_high) = self._box(left), self._box(
            right
        )
        gap = np.maximum(0, np.maximum(left_low - right_high, right_low - left_high))
        if gap @ gap > self._epsilon**2:
            return
        if max(len(left), len(right)) <= LEAF_ROWS:
            self._compare(left, right)
            return
        for left_half in _split_range(left):
            for right_half in _split_range(right):
                if left_half.start <= right_half.start:
                    self.run(left_half, right_half)

    def _box(self, rows: range) -> tuple[np.ndarray, np.ndarray]:
        if rows not in self._boxes:
            points = self._points[rows.start : rows.stop]
            self._boxes[rows] = points.min(axis=0), points.max(axis=0)
        return self._boxes[rows]

    def _compare(self, left: range, right: range) -> None:
        self.screened += len(left) * len(right)
        left_slice = slice(left.start, left.stop)
        right_slice = slice(right.start, right.stop)
        dot_products = self._points[left_slice] @ self._points[right_slice].T
        is_near = (
            dot_products - self._limits[right_slice] >= self._limits[left_slice, None]
        )
        if not is_near.any():
            return
        left_candidates = np.flatnonzero(is_near.any(axis=1)) + left.start
        right_candidates = np.flatnonzero(is_near.any(axis=0)) + right.start
        self.comparisons += len(left_candidates) * len(right_candidates)
        cosines = self._vectors[left_candidates] @ self._vectors[right_candidates].T
        src, dst = np.nonzero(cosines >= self._min_cosine)
        src = left_candidates[src]
        dst = right_candidates[dst]
        src, dst = src[src < dst], dst[src < dst]
        np.add.at(self.linked, src, self._copies[dst])
        np.add.at(self.linked, dst, self._copies[src])
        self.forest.link(src, dst)


def _split_range(rows: range) -> list[range]:
    middle = len(rows) // 2
    return [rows] if len(rows) <= LEAF_ROWS else [rows[:middle], rows[middle:]]
