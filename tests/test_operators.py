"""Compare skew-safe operators with brute force on small datasets with hot keys, ties and nulls."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from eventlake.operators import (
    communities,
    graphs,
    joins,
    overlaps,
    quantiles,
    ranking,
    timelines,
)
from tests.builders import at, make_df
from tests.comparing import assert_same_rows, in_order, collect_rows

LINKS_SCHEMA = "set_id bigint, member bigint"


def random_sets(seed: int, busy_members: int) -> dict[int, set[int]]:
    rng = random.Random(seed)
    return {
        set_id: {rng.randrange(100, 160) for _ in range(rng.randrange(1, 7))}
        | {member for member in range(busy_members) if rng.random() < 0.6}
        for set_id in range(90)
    }


def make_links_df(spark, sets):
    return make_df(
        spark,
        LINKS_SCHEMA,
        [(set_id, member) for set_id in sets for member in sets[set_id]],
    )


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def test_tiled_join_matches_inner_join(spark):
    rng = random.Random(1)
    left = [(rng.choice([0, 0, 0, 1, 2, None]), n) for n in range(60)] * 2
    right = [(rng.choice([0, 0, 1, 3, None]), n) for n in range(40)]
    dfs = make_df(spark, "k int, a int", left), make_df(spark, "k int, b int", right)
    tiled_df = joins.tiled_join(*dfs, "k", tile_rows=7)
    assert collect_rows(tiled_df) == collect_rows(dfs[0].join(dfs[1], "k"))


def test_rank_by_count_assigns_consecutive_ranks_by_descending_count(spark):
    rows = [(row_id, 1 + 600 // (row_id + 1)) for row_id in range(600)]
    ranked_df = ranking.rank_by_count(
        make_df(spark, "id bigint, n bigint", rows), "n", "id"
    )
    by_rank = sorted(collect_rows(ranked_df, "rank", "n"))
    assert by_rank == list(enumerate(sorted((n for _, n in rows), reverse=True), 1))


def test_exact_median(spark):
    rng = random.Random(2)
    groups = {
        "one": [3.5],
        "two apart": [-1e300, 1e300],
        "equal": [2.0] * 10,
        "close": [1 + rng.random() * 1e-9 for _ in range(50)],
        "around zero": [-2.0, -0.0, 0.0, 1e-320, 5.0],
        None: [round(rng.lognormvariate(0, 2), 1) for _ in range(400)],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    rows += [("one", invalid) for invalid in (None, float("nan"), float("inf"))] + [
        ("none", None)
    ]
    result = quantiles.exact_median(
        make_df(spark, "k string, x double", rows), ["k"], "x"
    )
    assert dict(collect_rows(result)) == {
        key: statistics.median(groups[key]) for key in groups
    }


def test_as_of_join_across_hours_and_days(spark):
    rng = random.Random(3)

    def random_timestamp():
        return at(rng.choice([-1, 0, 1]), hours=rng.choice([0, 1, 2, 24, 100]))

    right = [
        (rng.randrange(4), random_timestamp(), rng.choice(["a", "b", None]))
        for _ in range(40)
    ]
    left = [(rng.randrange(5), random_timestamp()) for _ in range(150)]

    def get_latest_value(key, time):
        earlier = [
            (t, value) for k, t, value in right if k == key and t <= time and value
        ]
        return max(earlier)[1] if earlier else None

    result = timelines.as_of_join(
        make_df(spark, "k int, t timestamp", left),
        make_df(spark, "k int, t timestamp, v string", right),
        ["k"],
        "t",
        "v",
    )
    assert collect_rows(result) == in_order(
        (*row, get_latest_value(*row)) for row in left
    )


def test_peak_windows_span_midnight(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(8), rng.randrange(-100, 100)) for _ in range(200)]
    expected = []
    for key in {key for key, _ in rows}:
        seconds = sorted(second for row_key, second in rows if row_key == key)
        counts = {
            start: sum(start <= s < start + 60 for s in seconds) for start in seconds
        }
        expected.append((key, max(counts.values()), at(max(counts, key=counts.get))))
    df = make_df(
        spark, "k int, t timestamp", [(key, at(second)) for key, second in rows]
    )
    assert collect_rows(timelines.find_peak_windows(df, ["k"], "t", 60)) == in_order(
        expected
    )


@pytest.mark.parametrize(
    ("busy_members", "busy_above", "tier_ratio", "min_shared"),
    [
        (0, 256, 8, 2),
        (1, 20, 8, 1),
        (4, 20, 8, 2),
        (3, 1, 8, 2),
        (2, 3, 2, 1),
        (5, 2, 2, 3),
    ],
)
def test_nearest_sets_are_exact_for_any_hot_key_threshold(
    spark, busy_members, busy_above, tier_ratio, min_shared
):
    sets = random_sets(busy_members, busy_members)
    candidates = defaultdict(list)
    for a, b in permutations(sets, 2):
        if len(sets[a] & sets[b]) >= min_shared:
            candidates[a].append((-jaccard(sets[a], sets[b]), b))
    expected = [
        (a, len(sets[a]), rank, b, len(sets[a] & sets[b]), -neg_similarity)
        for a in candidates
        for rank, (neg_similarity, b) in enumerate(sorted(candidates[a])[:3], 1)
    ]
    result = overlaps.find_nearest_sets(
        make_links_df(spark, sets), 3, min_shared, busy_above, tier_ratio
    )
    assert collect_rows(result) == in_order(expected)


def test_nearest_sets_avoid_cross_join_with_multiple_hot_key_tiers(spark):
    # Two members appear in every set, and no two sets share both of their other hot members.
    members = "explode(array(-1, -2, id DIV 10, 100000 + id % 3000)) AS member"
    links = spark.range(30_000).selectExpr("id AS set_id", members)
    nearest = collect_rows(
        overlaps.find_nearest_sets(links, limit=2, min_shared=2, busy_member=4)
    )
    assert Counter(shared for *_, shared, _ in nearest) == {3: 60_000}
    assert [other_id for set_id, _, _, other_id, *_ in nearest if set_id == 12_345] == [
        345,
        3_345,
    ]


def test_nearest_sets_avoid_cross_join_when_members_are_in_every_set(spark):
    # A naive self-join of these sets would produce twenty billion rows.
    links = spark.range(100_000).selectExpr(
        "id AS set_id", "explode(array(-1, -2, id)) AS member"
    )
    nearest = overlaps.find_nearest_sets(links, limit=2, min_shared=2)
    assert collect_rows(nearest.groupBy("other_id", "shared").count()) == [
        (0, 2, 99_999),
        (1, 2, 99_999),
        (2, 2, 2),
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_sets_match_brute_force(spark, threshold):
    sets = random_sets(5, busy_members=5)
    sets |= {200: sets[7], 201: set(range(300, 310)), 202: set(range(300, 305))}
    eligible_ids = sorted(set_id for set_id in sets if len(sets[set_id]) >= 3)
    pairs = [
        (a, b, jaccard(sets[a], sets[b])) for a, b in combinations(eligible_ids, 2)
    ]
    result = overlaps.find_similar_sets(
        make_links_df(spark, sets), threshold, min_size=3
    )
    assert collect_rows(result) == in_order(
        pair for pair in pairs if pair[2] >= threshold
    )


def test_connected_components_of_long_chain_hub_and_isolated_pairs(spark):
    chain = random.Random(6).sample(range(1000), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(-1, -n) for n in range(2, 200)],
        (2000, 2001),
        (3000, 3000),
    ]
    members = defaultdict(set)
    labels = graphs.connected_components(make_df(spark, "a bigint, b bigint", edges))
    for node, label in collect_rows(labels):
        members[label].add(node)
    expected = [set(chain), set(range(-199, 0)), {2000, 2001}]
    assert sorted(map(sorted, members.values())) == sorted(map(sorted, expected))


@pytest.mark.parametrize("passes", [3, 20])
def test_pagerank_matches_synchronous_power_iteration(spark, passes):
    sets = random_sets(7, busy_members=1)
    neighbours = defaultdict(list)
    for set_id, members in sets.items():
        for member in members:
            neighbours["set", set_id].append(("member", member))
            neighbours["member", member].append(("set", set_id))
    scores = dict.fromkeys(neighbours, 1.0)
    for _ in range(passes):
        scores = {
            node: 0.15
            + 0.85 * sum(scores[other] / len(neighbours[other]) for other in adjacent)
            for node, adjacent in neighbours.items()
        }
    result = graphs.bipartite_pagerank(
        make_links_df(spark, sets), "set_id", "member", passes
    )
    assert_same_rows(
        collect_rows(result), [(n, len(sets[n]), scores["set", n]) for n in sets]
    )


def test_roots_of_deep_chains_and_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 70)]
    cyclic = [(100, 101), (101, 102), (102, 100), (103, 100), (104, 103)]
    result = graphs.roots(make_df(spark, "node bigint, parent bigint", chain + cyclic))
    expected = [(n, p, 0, n) for n, p in chain] + [
        (n, p, None, None) for n, p in cyclic
    ]
    assert collect_rows(result) == in_order(expected)


def test_detects_planted_communities_despite_hub_node(spark):
    rng = random.Random(8)
    links = {
        (user % 5 * 20 + rng.randrange(20), user)
        for user in range(300)
        for _ in range(6)
    }
    links |= {(rng.randrange(100), user) for user in range(0, 300, 3)}
    links |= {(999, user) for user in range(300)}
    result = communities.detect_bipartite_communities(
        make_df(spark, LINKS_SCHEMA, links), "set_id", "member"
    )
    counts = Counter(
        (node // 20, label) for node, label in collect_rows(result) if node != 999
    )
    largest = counts.most_common(5)
    groups, labels = zip(*[pair for pair, _ in largest])
    assert len(set(groups)) == len(set(labels)) == 5
    assert sum(count for _, count in largest) >= 90
