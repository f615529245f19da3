"""Community detection in bipartite graphs, such as users and repositories.

Each move is scored by its observed minus expected edge count, which is the gain in bipartite
modularity (Barber, "Modularity and community detection in bipartite networks", 2007). This stops
hubs from pulling all nodes into one community. As in the Louvain method, single-node moves
alternate with community merges, because node moves alone converge to many small communities.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from eventlake.functions.totals import total
from eventlake.operators.graphs import relabel
from eventlake.operators.joins import lookup
from eventlake.scratch import materialize

MERGE_ROUNDS_PER_CYCLE = 3
MIN_GAIN = 0.002


def detect_bipartite_communities(
    edges: DataFrame, node_col: str, other_col: str, min_gain: float = MIN_GAIN
) -> DataFrame:
    """Assign a community ``label`` to each node in ``node_col``. ``edges`` must be distinct.

    Label propagation and merging repeat until a cycle raises modularity by less than ``min_gain``.
    """
    edges = materialize(
        _with_degree(
            _with_degree(edges.select(node_col, other_col), node_col), other_col
        )
    )
    edge_count = edges.count()
    labels = edges.select(node_col, col(f"{node_col}_links").alias("links")).distinct()
    labels = labels.withColumn("label", col(node_col))
    best_labels, best_modularity = labels, -math.inf
    while edge_count:
        other_labels = _propagate_labels(edges, labels, node_col, other_col, edge_count)
        labels = _propagate_labels(edges, other_labels, other_col, node_col, edge_count)
        labelled_edges = lookup(
            edges, labels.select(node_col, col("label").alias("a")), [node_col]
        )
        labelled_edges = lookup(
            labelled_edges,
            other_labels.select(other_col, col("label").alias("b")),
            [other_col],
        )
        community_edges = _sum_edge_weights(labelled_edges.withColumn("links", lit(1)))
        gain = (
            modularity := _compute_modularity(community_edges, edge_count)
        ) - best_modularity
        if gain > 0:
            best_labels, best_modularity = labels, modularity
        if gain < min_gain:
            break
        for merge_round in range(MERGE_ROUNDS_PER_CYCLE):
            community_edges = (
                _sum_edge_weights(community_edges) if merge_round else community_edges
            )
            merges = materialize(_find_community_merges(community_edges, edge_count))
            community_edges = relabel(
                relabel(community_edges, "a", merges), "b", merges
            )
            labels = relabel(labels, "label", merges)
    return best_labels.select(node_col, "label")


def _sum_edge_weights(community_edges: DataFrame) -> DataFrame:
    return materialize(
        community_edges.groupBy("a", "b").agg(F.sum("links").alias("links"))
    )


def _compute_modularity(community_edges: DataFrame, edge_count: int) -> float:
    """Return the fraction of edges within communities minus the fraction expected at random."""
    endpoints = community_edges.select(
        "*", posexplode(array("a", "b")).alias("end", "node")
    )

    def edge_fraction(condition: Column) -> Column:
        return total(when(condition, col("links"))) / edge_count

    observed = edge_fraction((col("end") == 0) & (col("a") == col("b")))
    expected = edge_fraction(col("end") == 0) * edge_fraction(col("end") == 1)
    return (
        endpoints.groupBy("node")
        .agg((observed - expected).alias("own"))
        .agg(F.sum("own"))
        .first()[0]
    )


def _with_degree(edges: DataFrame, node_col: str) -> DataFrame:
    return lookup(
        edges,
        edges.groupBy(node_col).agg(count("*").alias(f"{node_col}_links")),
        [node_col],
    )


def _propagate_labels(
    edges: DataFrame, labels: DataFrame, source: str, target: str, edge_count: int
) -> DataFrame:
    """Assign each ``target`` node the ``source`` neighbour label with the best modularity gain."""
    volumes = labels.groupBy("label").agg(F.sum("links").alias("volume"))
    candidate_labels = lookup(labels.drop("links"), volumes, ["label"])
    gain = col("votes") - col("links") * (col("volume") / edge_count)
    return materialize(
        lookup(edges, candidate_labels, [source])
        .groupBy(target, col(f"{target}_links").alias("links"), "label", "volume")
        .agg(count("*").alias("votes"))
        .groupBy(target, "links")
        .agg(max_by("label", struct(gain, "label")).alias("label"))
    )


def _find_community_merges(community_edges: DataFrame, edge_count: int) -> DataFrame:
    """Map each community (``node``) to its best merge target (``label``), if the target is larger.

    ``community_edges`` counts the edges from one side's nodes in ``a`` to the other's in ``b``.
    """
    is_first_side = col("end") == 0
    endpoints = community_edges.select(
        "*", posexplode(array("a", "b")).alias("end", "node")
    )
    volumes = endpoints.groupBy("node").agg(
        total(when(is_first_side, col("links"))).cast("double").alias("first"),
        total(when(~is_first_side, col("links"))).cast("double").alias("second"),
    )
    pairs = (
        endpoints.filter(col("a") != col("b"))
        .groupBy(
            "node", when(is_first_side, col("b")).otherwise(col("a")).alias("label")
        )
        .agg(F.sum("links").alias("links"))
    )
    partner_volumes = volumes.toDF("label", "partner_first", "partner_second")
    first_volume = col("first")
    second_volume = col("second")
    expected = (
        first_volume * col("partner_second") + second_volume * col("partner_first")
    ) / edge_count
    volume_diff = (
        col("partner_first") + col("partner_second") - first_volume - second_volume
    )
    candidate = struct(
        (col("links") - expected).alias("gain"), "label", volume_diff.alias("surplus")
    )
    best = col("best")
    is_larger = (best["surplus"] > 0) | (
        (best["surplus"] == 0) & (best["label"] < col("node"))
    )
    return (
        lookup(lookup(pairs, volumes, ["node"]), partner_volumes, ["label"])
        .groupBy("node")
        .agg(F.max(candidate).alias("best"))
        .filter((best["gain"] > 0) & is_larger)
        .select("node", "best.label")
    )
