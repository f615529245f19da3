"""Compare sketch, sampling and graph reports with exact results."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, length, timestamp_seconds, when

from eventlake import events
from eventlake.analytics import networks, sketches, users
from eventlake.plans import reports
from eventlake.plans.common_sql import CURATED_HISTORY, HISTORY
from tests.builders import event, flat
from tests.comparing import query, collect_rows


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


def test_approx_distinct_users_are_within_tolerance(spark, sample):
    exact_sql = f"""
        WITH days AS (SELECT user_id, created_at::DATE AS day FROM {HISTORY}
            WHERE user_id IS NOT NULL AND created_at IS NOT NULL)
        SELECT 'day', day, count(DISTINCT user_id) FROM days GROUP BY 2
        UNION ALL SELECT 'week', date_trunc('week', day)::DATE, count(DISTINCT user_id)
            FROM days GROUP BY 2
        UNION ALL SELECT 'all', min(day), count(DISTINCT user_id) FROM days"""
    actual = collect_rows(reports.approx_distinct_users(spark, sample))
    expected = collect_rows(query(sample, exact_sql))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=0.05, abs=2
    )


def test_high_cardinality_sketch_stays_small_and_accurate(spark):
    events_df = spark.range(2_000_000).select(
        col("id").alias("user_id"),
        timestamp_seconds(col("id") % 172_800).alias("created_at"),
    )
    sketches_df = sketches.daily_user_sketches(events_df)
    assert all(
        size < 40_000 for (size,) in collect_rows(sketches_df.select(length("sketch")))
    )
    estimates = {
        period: count
        for period, _, count in collect_rows(
            sketches.estimate_distinct_users(sketches_df)
        )
    }
    assert estimates["all"] == pytest.approx(2_000_000, rel=0.03)


def test_finds_top_repositories_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    repository_id = (
        when(row_id % 3 == 0, -1)
        .when(row_id % 300 == 1, -2)
        .when(row_id % 198 == 2, -3)
        .when(row_id % 300 == 4, None)
        .otherwise(row_id)
    )
    events_df = spark.range(0, 600_000, 1, 100).select(
        repository_id.alias("repository_id")
    )
    actual = dict(collect_rows(sketches.estimate_top_repositories(events_df)))
    assert {-1, -3} <= set(actual) <= {-1, -2, -3}
    assert (actual[-1], actual[-3]) == pytest.approx((200_000, 3_031), abs=600)


def test_top_repository_estimates_on_sample_are_within_tolerance(spark, sample):
    repositories_sql = (
        f"SELECT repository_id FROM {HISTORY} WHERE repository_id IS NOT NULL"
    )
    counts = Counter(
        repository for (repository,) in collect_rows(query(sample, repositories_sql))
    )
    actual = dict(collect_rows(reports.approx_busiest_repositories(spark, sample)))
    total = counts.total()
    assert {r for r in counts if counts[r] >= 0.005 * total} <= set(actual)
    assert all(counts[r] >= 0.003 * total for r in actual)
    assert all(abs(actual[r] - counts[r]) <= 0.002 * total for r in actual)


def test_approx_quantile_rank_error_is_within_tolerance(spark, sample):
    sizes = defaultdict(list)
    opened_prs_sql = f"""SELECT language, additions FROM {HISTORY}
        WHERE event_type = 'PullRequestEvent' AND action = 'opened' AND additions IS NOT NULL"""
    for language, additions in collect_rows(query(sample, opened_prs_sql)):
        sizes[language].append(additions)
    actual = collect_rows(reports.approx_change_size_quantiles(spark, sample))
    assert {row[0]: row[1] for row in actual} == {
        key: len(values) for key, values in sizes.items()
    }
    for language, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in sizes[language]
            assert (
                sum(size < estimate for size in sizes[language]) / count
                <= quantile + 0.005
            )
            assert (
                sum(size <= estimate for size in sizes[language]) / count
                >= quantile - 0.005
            )


def test_samples_complete_histories_for_about_ten_percent_of_users(spark, sample):
    counts = Counter(
        u for (u,) in collect_rows(query(sample, f"SELECT user_id FROM {HISTORY}")) if u
    )
    actual = dict(collect_rows(reports.sample_user_histories(spark, sample)))
    assert actual == {user: counts[user] for user in actual}
    assert abs(len(actual) - len(counts) / 10) <= 1 + 1.5 * math.sqrt(len(counts))


def test_user_sampling_is_independent_of_other_rows_and_partitioning(spark):
    users_df = spark.range(-5_000, 5_000).union(spark.sql("SELECT null"))
    full_sample = set(collect_rows(users.sample_users(users_df, "id")))
    subset_sample = set(
        collect_rows(users.sample_users(users_df.filter("id < 0").repartition(3), "id"))
    )
    assert subset_sample == {row for row in full_sample if row[0] < 0}
    assert 900 < len(full_sample) < 1_100


def test_components_distinguish_user_and_repository_ids_and_exclude_bots(spark):
    pushes = [(1, 2, None), (1, 3, "a"), (2, 1, "b"), (4, 3, "c"), (4, 9, "c")]
    pushes += [(5, 1, "x[bot]"), (5, 2, "x[bot]")]
    raw_events = [
        event(user_id=u, repository_id=r, user_name=name) for u, r, name in pushes * 2
    ]
    raw_events += [
        event(user_id=2, repository_id=2, event_type=events.STAR),
        event(repository_id=7),
    ]
    assert collect_rows(
        networks.find_collaboration_components(flat(spark, raw_events))
    ) == [
        (1, 1, 1, 1),
        (2, 2, 3, 2),
        (3, 2, 3, 2),
        (9, 2, 3, 2),
    ]


def test_connected_components_match_reference_implementation(spark, sample):
    pushes_sql = f"""SELECT DISTINCT user_id, repository_id FROM {HISTORY}
        WHERE event_type = 'PushEvent'
        AND user_id + repository_id IS NOT NULL AND ends_with(user_name, '[bot]') IS NOT TRUE"""
    components: list[tuple[set, set]] = []
    for user, repository in collect_rows(query(sample, pushes_sql)):
        connected = [
            component
            for component in components
            if user in component[0] or repository in component[1]
        ]
        merged = {user}.union(*[c[0] for c in connected]), {repository}.union(
            *[c[1] for c in connected]
        )
        components = [
            component for component in components if component not in connected
        ] + [merged]
    expected = {
        (r, min(repo_ids), len(repo_ids), len(user_ids))
        for user_ids, repo_ids in components
        for r in repo_ids
    }
    assert (
        set(collect_rows(reports.collaboration_components(spark, sample))) == expected
    )


def test_pagerank_matches_reference_implementation(spark, sample):
    edges_sql = f"SELECT DISTINCT user_id, repository_id FROM {CURATED_HISTORY}"
    edges = [
        (("user", u), r)
        for u, r in collect_rows(query(sample, edges_sql))
        if None not in (u, r)
    ]
    degrees = Counter(node for edge in edges for node in edge)
    scores = dict.fromkeys(degrees, 1.0)
    for _ in range(20):
        previous_scores, scores = scores, dict.fromkeys(degrees, 0.15)
        for a, b in edges:
            scores[a] += 0.85 * previous_scores[b] / degrees[b]
            scores[b] += 0.85 * previous_scores[a] / degrees[a]
    actual = collect_rows(reports.repository_rank(spark, sample))
    assert {r: user_count for r, user_count, _ in actual} == {
        r: degrees[r] for _, r in edges
    }
    assert {r: score for r, _, score in actual} == pytest.approx(
        {r: scores[r] for _, r in edges}
    )


def test_user_repositories_share_community_more_often_than_chance(spark, sample):
    actual = collect_rows(reports.repository_communities(spark, sample))
    label_by_repository = {repository: label for repository, label, _ in actual}
    sizes = Counter(label_by_repository.values())
    assert all(label <= r and size == sizes[label] for r, label, size in actual)
    edges_sql = f"""SELECT DISTINCT user_id, repository_id FROM {HISTORY}
        WHERE user_id + repository_id IS NOT NULL AND ends_with(user_name, '[bot]') IS NOT TRUE"""
    labels_by_user = defaultdict(list)
    for user, repository in collect_rows(query(sample, edges_sql)):
        labels_by_user[user].append(label_by_repository[repository])
    volumes = Counter(label for labels in labels_by_user.values() for label in labels)
    random_match_rate = sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )
    label_matches = [
        a == b for labels in labels_by_user.values() for a, b in zip(labels, labels[1:])
    ]
    assert sum(label_matches) / len(label_matches) > 2 * random_match_rate
