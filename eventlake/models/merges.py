"""Predict whether a pull request will be merged."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    struct,
    when,
)

from eventlake import events
from eventlake.analytics.repositories import CLOSED, filter_state_changes
from eventlake.functions import times
from eventlake.models.classifier import with_probability
from eventlake.operators.joins import lookup
from eventlake.scratch import materialize

SIZE_COLUMNS = ("additions", "deletions", "changed_files")
FEATURES = (
    *[f"log_{size}" for size in SIZE_COLUMNS],
    "repository_odds",
    "repository_experience",
)

# Pseudocount added to each repository's merges and rejections to smooth small samples.
PRIOR_OUTCOMES = 2


def predict_merge(events_df: DataFrame, cutoff: date) -> DataFrame:
    """Predict the merge ``probability`` of each pull request first closed on or after ``cutoff``.

    The model is trained on pull requests closed before the cutoff, using their size and their
    repository's merge history. ``merged`` is the actual outcome, for evaluation.
    """
    close_events = events.drop_nulls(
        filter_state_changes(events_df).filter(col("action") == CLOSED), "merged"
    )
    is_before_cutoff = col("created_at") < times.make_utc_timestamp(cutoff)
    pull_requests = materialize(
        close_events.groupBy("repository_id", "number")
        .agg(
            F.min(struct("created_at", *SIZE_COLUMNS)).alias("first"),
            bool_or("merged").alias("merged"),
            bool_or(when(is_before_cutoff, col("merged"))).alias("merged_early"),
        )
        .select(
            "repository_id",
            "number",
            "merged",
            "merged_early",
            *map(_log_size, SIZE_COLUMNS),
        )
    )
    label = col("merged_early")
    repository_stats = pull_requests.groupBy("repository_id").agg(
        count_if(label).alias("merges"), count_if(~label).alias("rejections")
    )
    # Exclude each example's own outcome from its repository's counts to avoid target leakage.
    merges = col("merges") - label.eqNullSafe(True).cast("int")
    rejections = col("rejections") - label.eqNullSafe(False).cast("int")
    features_df = lookup(
        pull_requests, repository_stats, ["repository_id"]
    ).withColumns(
        {
            "repository_odds": log(
                (merges + PRIOR_OUTCOMES) / (rejections + PRIOR_OUTCOMES)
            ),
            "repository_experience": log1p(merges + rejections),
        }
    )
    train_df = features_df.filter(label.isNotNull())
    test_df = features_df.filter(label.isNull())
    predictions = with_probability(test_df, train_df, FEATURES, "merged_early")
    return predictions.select("repository_id", "number", "merged", "probability")


def _log_size(size: str) -> Column:
    return log1p(greatest(col("first")[size], lit(0))).alias(f"log_{size}")
