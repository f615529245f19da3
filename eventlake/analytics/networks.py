"""Graph analytics on user-repository interactions and fork lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from eventlake import events
from eventlake.operators import graphs
from eventlake.operators.communities import detect_bipartite_communities
from eventlake.operators.joins import lookup
from eventlake.scratch import materialize

_EDGE_KEYS = ["user_id", "repository_id"]


def find_collaboration_components(events_df: DataFrame) -> DataFrame:
    """Find connected components of repositories linked by the users who push to them.

    Bots are excluded because they would connect everything. The component id is its smallest
    repository id. User nodes are eliminated first by linking each user's repositories to an anchor,
    the one with the smallest id.
    """
    edges = materialize(
        _links(events_df.filter(events.has_event_type(events.PUSH) & ~events.is_bot()))
    )
    anchors = edges.groupBy("user_id").agg(F.min("repository_id").alias("home"))
    repository_edges = materialize(lookup(edges, anchors, ["user_id"]).drop("user_id"))
    labels = graphs.connected_components(repository_edges.toDF("a", "b")).toDF(
        "repository_id", "label"
    )
    anchored_user_count = count_if(col("repository_id") == col("home"))
    members = materialize(
        repository_edges.groupBy("repository_id")
        .agg(anchored_user_count.alias("users"))
        .join(labels, "repository_id", "left")
        .withColumn("label", coalesce("label", "repository_id"))
    )
    components = members.groupBy("label").agg(
        F.min("repository_id").alias("component_id"),
        count("*").alias("repositories"),
        F.sum("users").alias("users"),
    )
    return lookup(members.drop("users"), components, ["label"]).drop("label")


def compute_repository_pagerank(
    events_df: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute each repository's user count and PageRank in the bipartite user-repository graph."""
    edges = _links(events.filter_curated_types(events_df))
    ranked = graphs.bipartite_pagerank(edges, "repository_id", "user_id", iterations)
    return ranked.withColumnRenamed("links", "users")


def resolve_fork_lineage(events_df: DataFrame) -> DataFrame:
    """Resolve each fork's parent, root repository and depth.

    If a fork has multiple parents, the smallest id is used. Forks descending from a cycle have no root.
    """
    parents = (
        events_df.filter(
            events.has_event_type(events.FORK)
            & (col("fork_id") != col("repository_id"))
        )
        .groupBy(col("fork_id").alias("node"))
        .agg(F.min("repository_id").alias("parent"))
    )
    return graphs.roots(parents).toDF("fork_id", "parent_id", "root_id", "depth")


def detect_repository_communities(events_df: DataFrame) -> DataFrame:
    """Cluster repositories into communities by user overlap, excluding bots.

    Every repository with non-bot user activity gets a ``community_id`` (the smallest repository id
    in its community) and the number of ``repositories`` in that community.
    """
    edges = _links(events_df.filter(~events.is_bot()))
    labels = detect_bipartite_communities(edges, "repository_id", "user_id")
    communities = labels.groupBy("label").agg(
        F.min("repository_id").alias("community_id"), count("*").alias("repositories")
    )
    return lookup(labels, communities, ["label"]).drop("label")


def _links(events_df: DataFrame) -> DataFrame:
    return events.drop_nulls(events_df, *_EDGE_KEYS).select(*_EDGE_KEYS).distinct()
