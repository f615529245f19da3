"""Tests for model accuracy on held-out weeks, data leakage and edge cases."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count

from eventlake import events
from eventlake.functions import times
from eventlake.jobs import landing
from eventlake.models import (
    fares,
    merges,
    recommendations,
    segments,
    user_return,
    volume,
)
from eventlake.plans import predictions
from eventlake.plans.common_sql import CURATED_HISTORY
from eventlake.plans.predictions import LAST_FORTNIGHT, LAST_WEEK
from eventlake.sources import extracts
from tests.builders import at, event, flat, make_df, write_archive
from tests.comparing import assert_same_rows, query, collect_rows

CUTOFF = date(2024, 1, 10)


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def history(spark, data_root):
    return extracts.read_flat_history(spark, str(data_root / "sf0.01"))


def area_under_curve(labels_and_scores) -> float:
    labels, scores = map(pd.Series, zip(*labels_and_scores))
    positives = labels.sum()
    negatives = (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def before(events_df, cutoff):
    return events_df.where(col("created_at") < times.make_utc_timestamp(cutoff))


def star(user, repository, day=0):
    time = at(days=day)
    return event(
        event_type=events.STAR, user_id=user, repository_id=repository, created_at=time
    )


def test_recommendations_beat_popularity_baseline(spark, sample):
    stars_sql = f"""SELECT user_id, repository_id, created_at < '{LAST_WEEK}' FROM {CURATED_HISTORY}
        WHERE event_type = 'WatchEvent'
            AND user_id + repository_id + year(created_at) IS NOT NULL"""
    train = defaultdict(set)
    holdout = defaultdict(set)
    recs_by_user = defaultdict(list)
    for user, repository, is_train in collect_rows(query(sample, stars_sql)):
        (train if is_train else holdout)[user].add(repository)
    counts = Counter(repository for starred in train.values() for repository in starred)
    popular = sorted(counts, key=lambda repository: (-counts[repository], repository))[
        :200
    ]
    result = collect_rows(predictions.recommend_repositories(spark, sample))
    for user, _, repository, score in sorted(result):
        recs_by_user[user].append((repository, score))
    assert set(recs_by_user) == set(train)
    hits = baseline = 0
    for user, recs in recs_by_user.items():
        repositories, scores = zip(*recs)
        assert len(set(repositories) & (counts.keys() - train[user])) == len(recs) == 10
        assert list(scores) == sorted(scores, reverse=True)
        hits += not holdout[user].isdisjoint(repositories)
        baseline += not holdout[user].isdisjoint(
            [r for r in popular if r not in train[user]][:10]
        )
    assert hits >= 1.5 * baseline > 0


def test_recommendations_exclude_already_starred_and_ignore_stars_after_cutoff(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "RANKS_PER_BLOCK", 4)
    raw = [star(1, repository) for repository in range(12)]
    raw += [star(2, 12), star(2, 12), star(None, 13), star(3, None)]
    raw += [star(2, 99, day=9), star(4, 0, day=30)]
    result = collect_rows(
        recommendations.recommend(flat(spark, raw), CUTOFF), "user_id", "repository_id"
    )
    assert [r for user, r in result if user == 1] == [12]
    assert Counter(user for user, _ in result) == {1: 1, 2: 10}
    assert {r for user, r in result if user == 2} < set(range(12))


def test_recommendations_match_brute_force_top_k(spark, monkeypatch):
    rng = random.Random(0)
    pairs = {(user, rng.randrange(900)) for user in range(300) for _ in range(5)}
    events_df = flat(spark, [star(*pair) for pair in sorted(pairs)])
    factor_dfs = recommendations._with_tastes(
        make_df(spark, "user_id long, repository_id long", pairs)
    )
    factor_dfs = [
        df.withColumn(key, col(key).cast(events_df.schema[key].dataType))
        for df, key in zip(factor_dfs, ("user_id", "repository_id"))
    ]
    monkeypatch.setattr(recommendations, "_with_tastes", lambda stars_df: factor_dfs)
    monkeypatch.setattr(recommendations, "USERS_PER_BLOCK", 70, raising=False)
    monkeypatch.setattr(recommendations, "RANKS_PER_BLOCK", 200)
    users, repositories = (df.collect() for df in factor_dfs)
    item_factors = np.array([row.tastes for row in repositories])
    bonus = [recommendations.POPULARITY_WEIGHT / row["rank"] for row in repositories]
    expected = []
    for user in users:
        scores = zip(
            -(item_factors @ user.tastes + bonus),
            (row.repository_id for row in repositories),
        )
        unstarred = [
            r for _, r in sorted(scores) if (int(user.user_id), int(r)) not in pairs
        ]
        expected += [
            (user.user_id, rank, r) for rank, r in enumerate(unstarred[:10], 1)
        ]
    result = collect_rows(
        recommendations.recommend(events_df, CUTOFF),
        "user_id",
        "place",
        "repository_id",
    )
    assert sorted(result) == sorted(expected)


def test_candidate_generation_prunes_blocks_that_cannot_reach_top_k(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "RANKS_PER_BLOCK", 2)
    monkeypatch.setattr(recommendations, "USERS_PER_BLOCK", 1)
    item_factors = [
        [9.0, 0.0],
        [8.0, 1.0],
        [0.0, 5.0],
        [4.0, 0.0],
        [0.0, 0.5],
        [0.3, 0.0],
    ]
    schema = "repository_id long, rank long, tastes array<float>"
    repositories_df = make_df(
        spark, schema, [(n, 6 - n, vec) for n, vec in enumerate(item_factors)]
    )
    user_factors = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 0.0])]
    users_df = make_df(spark, "user_id long, tastes array<float>", user_factors)
    stars_df = make_df(
        spark, "user_id long, repository_id long", [(1, 5), (2, 5), (3, 0), (3, 1)]
    )
    result = recommendations.generate_candidates(
        users_df, repositories_df, stars_df, count=1
    )
    # Each scanned block yields one candidate: the first block for user 1, the first two for
    # user 2, and all but the fully starred block for user 3.
    assert collect_rows(result, "user_id", "repository_id") == [
        (1, 0),
        (2, 1),
        (2, 2),
        (3, 3),
        (3, 5),
    ]


def test_predictions_work_after_landing_and_observation(spark, history, tmp_path):
    source = write_archive(tmp_path / "in", "2024-01-01-0.json.gz", [event()])
    landing.land(spark, source, str(tmp_path / "raw"))
    spark.range(1).observe(Observation(), count("*").alias("rows")).collect()
    result = collect_rows(user_return.predict_return(history, LAST_WEEK), "probability")
    assert len(set(result)) > 1


def test_recommendations_without_stars_are_empty(spark):
    assert recommendations.recommend(
        flat(spark, [star(1, 1, day=30)]), CUTOFF
    ).isEmpty()


def test_return_model_meets_auc_and_calibration_thresholds(spark, sample):
    result = collect_rows(
        predictions.predict_user_return(spark, sample), "returned", "probability"
    )
    assert area_under_curve(result) >= 0.75
    return_rate, mean_probability = np.mean(result, axis=0)
    assert abs(mean_probability - return_rate) < 0.07


def test_return_model_does_not_leak_future_data(history):
    full_df = user_return.predict_return(history, LAST_WEEK)
    truncated_df = user_return.predict_return(before(history, LAST_WEEK), LAST_WEEK)
    assert dict(collect_rows(truncated_df, "user_id", "probability")) == pytest.approx(
        dict(collect_rows(full_df, "user_id", "probability")), abs=2e-6
    )


def test_return_model_uses_one_week_label_window_and_handles_empty_training_set(spark):
    raw = [event(user_id=user, created_at=at(days=8)) for user in (1, 2, None)]
    after_cutoff = [(1, 15.9), (2, 16), (3, 9)]
    raw += [event(user_id=user, created_at=at(days=day)) for user, day in after_cutoff]
    result = collect_rows(user_return.predict_return(flat(spark, raw), CUTOFF))
    assert result == [(1, True, 0.5), (2, False, 0.5)]


def test_merge_model_meets_auc_threshold(spark, sample):
    result = collect_rows(
        predictions.predict_pull_request_merge(spark, sample), "merged", "probability"
    )
    assert area_under_curve(result) >= 0.72


def test_merge_model_does_not_leak_holdout_labels(history):
    is_holdout = col("created_at") >= times.make_utc_timestamp(LAST_FORTNIGHT)
    flipped_df = history.withColumn("merged", col("merged") != is_holdout)
    original_scores, flipped_scores = (
        {
            row[:2]: row[3]
            for row in collect_rows(merges.predict_merge(df, LAST_FORTNIGHT))
        }
        for df in (history, flipped_df)
    )
    assert flipped_scores == pytest.approx(original_scores, abs=2e-6)


def test_merge_model_scores_only_pull_requests_first_closed_after_cutoff(spark):
    closings = [(1, 0, False), (1, 20, True), (2, 20, False), (2, 21, True)]
    closings += [(3, 20, None), (4, 1, True)]
    shared = {"event_type": events.PULL_REQUEST, "action": "closed", "repository_id": 1}
    raw = [
        event(
            number=number,
            created_at=at(days=day),
            merged=merged,
            additions=-number,
            **shared,
        )
        for number, day, merged in closings
    ]
    ((_, number, merged, probability),) = collect_rows(
        merges.predict_merge(flat(spark, raw), CUTOFF)
    )
    assert (number, merged) == (2, True) and 0 < probability < 1


def test_segments_have_low_inertia_and_exact_centroid_distances(spark, sample):
    shares = ", ".join(
        f"avg((event_type = '{event_type}')::INT)"
        for event_type in events.CURATED_TYPES
    )
    profiles_sql = f"""SELECT user_id, count(*), {shares} FROM {CURATED_HISTORY}
        WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 5"""
    expected = np.array(sorted(collect_rows(query(sample, profiles_sql))))
    result = np.array(sorted(collect_rows(predictions.segment_users(spark, sample))))
    assert (result[:, :2] == expected[:, :2]).all()
    profiles = expected[:, 2:]
    labels = result[:, 2].astype(int)
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert result[:, 3] == pytest.approx(distances[np.arange(len(labels)), labels])
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (result[:, 3] ** 2).sum() <= 0.25 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_fewer_profiles_than_segments(spark):
    raw = [event(user_id=user) for user in (1, 2, None)] * 5 + [event(user_id=3)]
    assert collect_rows(segments.segment_users(flat(spark, raw))) == [
        (1, 5, 0, 0.0),
        (2, 5, 0, 0.0),
    ]


def test_forecast_beats_mean_baseline(spark, sample):
    baseline_sql = f"""SELECT event_type, count(*) / (35 * 24) FROM {CURATED_HISTORY}
        WHERE created_at >= '2023-11-20' AND created_at < '{LAST_WEEK}' GROUP BY 1"""
    mean = dict(collect_rows(query(sample, baseline_sql)))
    holdout_sql = f"""SELECT event_type, date_trunc('hour', created_at), count(*) FROM {CURATED_HISTORY}
        WHERE created_at >= '{LAST_WEEK}' AND created_at < '2024-01-01' GROUP BY ALL"""
    result = collect_rows(predictions.forecast_hourly_volume(spark, sample))
    assert len(result) == 5 * 7 * 24
    assert [row[:3] for row in result if row[2]] == collect_rows(
        query(sample, holdout_sql)
    )
    error = sum(abs(actual - forecast) for _, _, actual, forecast in result)
    assert error <= 0.7 * sum(
        abs(actual - mean[event_type]) for event_type, _, actual, _ in result
    )


def test_forecast_does_not_leak_future_data(history):
    full_df = volume.forecast_volume(history, LAST_WEEK)
    truncated_df = volume.forecast_volume(before(history, LAST_WEEK), LAST_WEEK)
    assert_same_rows(
        collect_rows(truncated_df.drop("actual")), collect_rows(full_df.drop("actual"))
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_fare_estimates_beat_median_baseline(spark, data_root, scale):
    result = collect_rows(
        predictions.estimate_trip_fares(spark, str(data_root / scale))
    )
    valid = [(fare, estimate) for _, _, fare, estimate in result if fare and fare > 0]
    median_fare = statistics.median(fare for fare, _ in valid)
    error = statistics.median(abs(fare - estimate) for fare, estimate in valid)
    assert error <= 0.4 * statistics.median(
        abs(fare - median_fare) for fare, _ in valid
    )


def test_fare_model_is_robust_to_outliers(spark):
    rng = random.Random(1)
    rows = [(d, 3 + 2 * d) for d in (rng.uniform(1, 20) for _ in range(400))]
    rows += [(5.0, 1e12)] * 5 + [
        (5.0, None),
        (5.0, math.nan),
        (3e38, -1.0),
        (1e-40, 2.0),
    ]
    invalid_rows = [(0.0, 1.0), (None, 1.0), (math.inf, 1.0), (math.nan, 1.0)]
    trips_df = make_df(
        spark, "trip_distance float, fare_amount double", rows + invalid_rows
    )
    result = collect_rows(
        fares.estimate_fares(trips_df), "trip_distance", "estimated_fare"
    )
    assert len(result) == len(rows) and all(0 < estimate < 50 for _, estimate in result)
    assert dict(result)[5.0] == pytest.approx(13, rel=0.05)
