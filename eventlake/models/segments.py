"""Segment users by their distribution of event types."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, row_number, sqrt

from eventlake import events
from eventlake.operators.joins import lookup
from eventlake.scratch import materialize

SHARE_COLUMNS = [f"share_of_{event_type}" for event_type in events.CURATED_TYPES]


def segment_users(
    events_df: DataFrame, num_segments: int = 4, min_events: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster users with at least ``min_events`` by their share of each curated event type.

    ``distance`` is the Euclidean distance from a user to their ``segment``'s centroid. Many users
    have identical profiles, so k-means runs on the distinct profiles, weighted by user count.
    """
    shares = [
        avg(events.has_event_type(event_type).cast("int")).alias(name)
        for event_type, name in zip(events.CURATED_TYPES, SHARE_COLUMNS, strict=True)
    ]
    users = materialize(
        events.drop_nulls(events.filter_curated_types(events_df), "user_id")
        .groupBy("user_id")
        .agg(count("*").alias("events"), *shares)
        .filter(col("events") >= min_events)
    )
    assignments = _assign_segments(users, num_segments, seed)
    centroids = assignments.groupBy("segment").agg(
        *[avg(name).alias(f"mean_{name}") for name in SHARE_COLUMNS]
    )
    squared_distance = sum(
        (col(name) - col(f"mean_{name}")) ** 2 for name in SHARE_COLUMNS
    )
    return lookup(assignments, centroids, ["segment"]).select(
        "user_id", "events", "segment", sqrt(squared_distance).alias("distance")
    )


def _assign_segments(users: DataFrame, num_segments: int, seed: int) -> DataFrame:
    profiles = materialize(users.groupBy(*SHARE_COLUMNS).agg(count("*").alias("users")))
    if profiles.count() <= num_segments:
        # Too few profiles to cluster, and k-means would fail, so give each its own segment.
        segment_id = row_number().over(Window.orderBy(*SHARE_COLUMNS)) - 1
        return lookup(users, profiles.withColumn("segment", segment_id), SHARE_COLUMNS)
    assembler = VectorAssembler(inputCols=SHARE_COLUMNS, outputCol="features")
    k_means = KMeans(
        k=num_segments,
        weightCol="users",
        predictionCol="segment",
        maxIter=50,
        tol=1e-3,
        seed=seed,
    )
    return k_means.fit(assembler.transform(profiles)).transform(
        assembler.transform(users)
    )
