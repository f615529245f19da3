"""Iterative graph algorithms implemented with joins and aggregations.

Intermediate results are materialized to shared storage, so losing an executor recomputes at most
one iteration. Joins use ``lookup``, so even a node with a third of all edges causes no stragglers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from eventlake.operators.joins import lookup
from eventlake.scratch import materialize

DAMPING = 0.85
PASSES_PER_COPY = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a connected component ``label`` to each ``node`` of the edges ``(a, b)``.

    Randomised contraction (Bögeholz et al., "In-database connected component analysis", 2020): each
    node is mapped to the lowest-hashing node among itself and its neighbours, and the process
    repeats on the contracted graph. The graph shrinks by a constant factor each time, so even long
    chains need few iterations. Nodes whose only edge is a self-loop are excluded.
    """
    mappings = []
    remaining_edges = _materialize_edges(edges)
    while not remaining_edges.isEmpty():
        mapping = materialize(_find_min_neighbours(remaining_edges, seed=len(mappings)))
        mappings.append(mapping)
        remaining_edges = _materialize_edges(
            relabel(relabel(remaining_edges, "a", mapping), "b", mapping)
        )
    if not mappings:
        return remaining_edges.select(col("a").alias("node"), col("b").alias("label"))
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = relabel(mapping, "label", labels)
    return labels


def bipartite_pagerank(
    edges: DataFrame, node_col: str, other_col: str, iterations: int
) -> DataFrame:
    """Compute the PageRank ``score`` and degree (``links``) of each node in ``node_col``.

    Edges must be distinct and are treated as undirected. All scores start at 1. One side's scores
    depend only on the other side's previous scores, so each iteration computes only the side that
    the final result needs.
    """
    edges = materialize(edges.select(node_col, other_col))
    source, target = (other_col, node_col) if iterations % 2 else (node_col, other_col)
    scores = edges.groupBy(source).agg(
        count("*").alias("links"), lit(1.0).alias("score")
    )
    for iteration in range(iterations):
        if iteration and iteration % PASSES_PER_COPY == 0:
            scores = materialize(scores)
        contributions = scores.select(
            source, (col("score") / col("links")).alias("share")
        )
        score = 1 - DAMPING + DAMPING * F.sum("share")
        scores = (
            lookup(edges, contributions, [source])
            .groupBy(target)
            .agg(count("*").alias("links"), score.alias("score"))
        )
        source, target = target, source
    return scores


def roots(parents: DataFrame) -> DataFrame:
    """Add the ``root`` and ``depth`` of each ``node``, given its single ``parent``.

    Both are null if the ancestor chain reaches a cycle. Pointer jumping resolves a chain of length
    n in log n iterations, and only nodes with children take part in those iterations.
    """
    parents = materialize(parents)
    initial_state = {
        "root": col("parent"),
        "depth": lit(1).cast("bigint"),
        "done": lit(False),
    }
    parent_ids = parents.select(col("parent").alias("node")).distinct()
    internal_nodes = (
        parents.join(parent_ids, "node", "left_semi")
        .withColumns(initial_state)
        .drop("parent")
    )
    unresolved_count = None
    while True:
        internal_nodes = materialize(_jump_pointers(internal_nodes, internal_nodes))
        previous_count = unresolved_count
        unresolved_count = internal_nodes.filter(~col("done")).count()
        # If an iteration resolves no nodes, all remaining nodes lead to cycles.
        if unresolved_count in (0, previous_count):
            break
    is_resolved = col("done")
    return _jump_pointers(parents.withColumns(initial_state), internal_nodes).select(
        "node",
        "parent",
        when(is_resolved, col("root")).alias("root"),
        when(is_resolved, col("depth")).cast("int").alias("depth"),
    )


def relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unmapped nodes unchanged."""
    label_lookup = mapping.select(col("node").alias(column), col("label").alias("_new"))
    joined = lookup(df, label_lookup, [column], "left")
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_endpoint = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("label")
    )
    return endpoints.groupBy("node").agg(
        min_by("label", hash_node("label")).alias("label")
    )


def _materialize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.filter(col("a") != col("b")).distinct())


def _jump_pointers(nodes: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Replace each node's pointer with its target's pointer. A target with no pointer is a root."""
    next_pointers = ancestors.select(
        col("node").alias("root"), struct("root", "depth", "done").alias("_ahead")
    )
    return (
        lookup(nodes, next_pointers, ["root"], "left")
        .withColumns(
            {
                "root": coalesce("_ahead.root", "root"),
                "depth": col("depth") + coalesce("_ahead.depth", lit(0)),
                "done": coalesce("_ahead.done", lit(True)),
            }
        )
        .drop("_ahead")
    )
