"""Tests for nearest-neighbour search and embedding deduplication against brute force."""

import math

import numpy as np
import pytest

from eventlake.llm import embedding_dedup, plans
from eventlake.llm.embedding_dedup import IntervalJoin, near_duplicates
from eventlake.llm.neighbours import (
    VantagePointTree,
    find_nearest_neighbours,
    count_query_blocks,
)
from tests.comparing import assert_same_rows, in_order, query, collect_rows
from tests.llm.builders import (
    assert_colliding_columns_preserved,
    make_df,
    connected_component_ids,
    with_colliding_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def table(spark, vectors, labels=None):
    labels = [0] * len(vectors) if labels is None else labels.tolist()
    return make_df(spark, zip(range(len(vectors)), vectors.tolist(), labels), SCHEMA)


def brute_force_top_k(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        for rank, vec_id in enumerate(ranked_ids[:k], 1):
            neighbours.append((query_id, rank, int(vec_id), float(scores[vec_id])))
    return neighbours


def brute_force_groups(
    vectors: np.ndarray, labels: np.ndarray, min_cosine: float
) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= min_cosine)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    component_ids = connected_component_ids(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), component_id, n == component_id)
        for n, component_id in enumerate(component_ids)
    ]


def sample_vectors(sample_dir):
    columns = query(
        sample_dir, "SELECT embedding, label FROM embeddings ORDER BY vec_id"
    ).to_pydict()
    return np.array(columns["embedding"]), np.array(columns["label"])


def test_search_without_relaxation_is_exact_across_shards_with_ties(spark):
    rng = np.random.default_rng(0)
    vectors = rng.integers(1, 7, (2_500, 3)) * rng.choice([-1.0, 1.0], (2_500, 3))
    df = table(spark, vectors)
    result = find_nearest_neighbours(df.filter("vec_id % 50 = 0"), df, 9, 1.0, 900, 20)
    assert collect_rows(result) == in_order(
        brute_force_top_k(vectors, range(0, 2_500, 50), 9)
    )


@pytest.mark.filterwarnings("ignore:overflow")
def test_search_finds_all_neighbours_when_a_vector_norm_overflows():
    vectors = np.random.default_rng(0).normal(size=(1_000, 4))
    query_ids = np.arange(0, 1_000, 100)
    vectors[100, 2] = 1e200
    _, neighbour_ids, _ = VantagePointTree(np.arange(1_000), vectors).search(
        query_ids, vectors[query_ids], 10
    )
    assert neighbour_ids.tolist() == [
        vec_id for _, _, vec_id, _ in brute_force_top_k(vectors, query_ids, 10)
    ]


def test_search_is_exact_with_many_queries_per_tree(spark):
    vectors = np.random.default_rng(1).integers(1, 50, (2_200, 3)).astype(float)
    df = table(spark, vectors)
    result = find_nearest_neighbours(df, df, 2, relaxation=1.0, shard_rows=275)
    assert collect_rows(result) == in_order(brute_force_top_k(vectors, range(2_200), 2))


def test_query_block_count_balances_block_size_and_parallelism():
    assert count_query_blocks(1_000_000, 32_768, tasks_per_shard=1) == 31
    assert count_query_blocks(5_000, 32_768, tasks_per_shard=8) == 5
    assert count_query_blocks(0, 32_768, tasks_per_shard=8) == 1


def test_relaxation_reduces_comparisons_within_approximation_bound():
    vectors = np.random.default_rng(0).normal(size=(8_000, 5))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(8_000)
    comparison_counts = []
    distances = []
    for relaxation in (1.0, 2.0):
        tree = VantagePointTree(ids, vectors, leaf_rows=16)
        *_, scores = tree.search(ids[:1], vectors[:1], 10, relaxation)
        comparison_counts.append(tree.comparisons)
        distances.append(math.sqrt(2 - 2 * scores[-1]))
    assert comparison_counts[1] < comparison_counts[0] < 4_000
    assert distances[0] <= distances[1] <= 2 * distances[0]


def test_search_ignores_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (4, [1.0]),
    ]
    all_rows = [*valid_rows, (None, [9.0, 9.0]), *enumerate(INVALID_VECTORS, 5)]
    df = with_colliding_columns(
        make_df(spark, [(*row, None) for row in all_rows], SCHEMA), "shard", "score"
    )
    result = find_nearest_neighbours(df.filter("vec_id != 3"), df, 5)
    assert collect_rows(result) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (2, 1, 3, 3.0),
        (2, 2, 1, 2.0),
    ]
    assert find_nearest_neighbours(df, df.limit(0), 5).isEmpty()
    assert find_nearest_neighbours(df.limit(0), df, 5).isEmpty()


def test_embedding_neighbours_plan_has_high_recall(spark, data_root):
    sample_dir = data_root / "sf0.1"
    vectors, _ = sample_vectors(sample_dir)
    exact_pairs = {
        (row[0], row[2])
        for row in brute_force_top_k(vectors, range(0, len(vectors), 20), 20)
    }
    actual = collect_rows(
        plans.embedding_neighbours(spark, str(sample_dir)),
        "query_id",
        "vec_id",
        "score",
    )
    assert len(actual) == len(exact_pairs)
    assert len(exact_pairs & {row[:2] for row in actual}) >= 0.95 * len(exact_pairs)
    assert_same_rows(
        actual, [(a, b, float(vectors[a] @ vectors[b])) for a, b, _ in actual]
    )


@pytest.mark.parametrize("block_rows", [2_048, 20])
def test_grid_join_finds_all_near_duplicate_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(embedding_dedup, "FAN_OUT", 4)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(150, 12)) * 0.8 ** np.arange(12)
    vectors = centres[rng.integers(0, 150, 900)] + rng.normal(size=(900, 12)) * 0.07
    vectors[600:700], labels = vectors[0], rng.choice([0, 0, 0, 1], 900)
    result = near_duplicates(
        table(spark, vectors, labels), within=["label"], block_rows=block_rows
    )
    expected = brute_force_groups(vectors, labels, 0.98)
    assert collect_rows(
        result, "vec_id", "n_links", "component_id", "kept"
    ) == in_order(expected)


def test_distant_intervals_are_skipped():
    angles = np.linspace(0, 2 * np.pi, 8_000, endpoint=False)
    circle = np.column_stack([np.cos(angles), np.sin(angles)])
    join = IntervalJoin(circle, circle, np.ones(8_000, int), math.cos(0.01), 0.01)
    join.run(range(8_000), range(8_000))
    assert set(join.linked) == {24} and not join.forest.roots().any()
    assert join.comparisons <= join.screened < 8_000**2 / 20


def test_projected_distances_prune_pairs_when_bounding_boxes_cannot():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3_000, 64))
    vectors[-100:] = vectors[:100] + rng.normal(size=(100, 64)) * 0.2
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    join = IntervalJoin(
        unit_vectors,
        unit_vectors[:, :16],
        np.ones(3_000, int),
        0.98,
        0.2 + embedding_dedup.SLACK,
    )
    join.run(range(3_000), range(3_000))
    assert (
        join.linked.tolist()
        == ((unit_vectors @ unit_vectors.T >= 0.98).sum(axis=1) - 1).tolist()
    )
    assert 0 < join.linked.sum() < 200 and join.comparisons < join.screened / 10


def test_invalid_or_incomparable_vectors_have_no_near_duplicates(spark):
    duplicate_rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [1e300, 1e298], 0)]
    unmatched_rows = [
        (3, [1.0, 0.0], None),
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0], 1),
        (6, [1.0], 0),
    ]
    unmatched_rows += [
        (None, [1.0, 0.0], 0),
        *[(n, vector, 0) for n, vector in enumerate(INVALID_VECTORS * 2, 7)],
    ]
    df = with_colliding_columns(
        make_df(spark, duplicate_rows + unmatched_rows, SCHEMA), "kept"
    )
    result = near_duplicates(df, within=["label"])
    assert_colliding_columns_preserved(result)
    expected = (
        [(1, 2, 1, True)] * 2
        + [(2, 2, 1, False)]
        + [(n, 0, n, True) for n, *_ in unmatched_rows]
    )
    assert collect_rows(
        result, "vec_id", "n_links", "component_id", "kept"
    ) == in_order(expected)
    assert near_duplicates(df.limit(0)).isEmpty()


def test_embedding_groups_plan_matches_brute_force(spark, data_root):
    sample_dir = data_root / "sf0.01"
    expected = brute_force_groups(*sample_vectors(sample_dir), 0.98)
    assert collect_rows(plans.embedding_groups(spark, str(sample_dir))) == in_order(
        expected
    )
