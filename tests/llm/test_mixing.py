"""Tests for Pfair mixing against its lag bound and a sequential reference scheduler."""

import math
import random
from collections import Counter
from fractions import Fraction
from functools import reduce

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from eventlake.llm import mixing, pfair, plans
from eventlake.session import settings
from tests.comparing import in_order, collect_rows
from tests.llm.builders import (
    assert_colliding_columns_preserved,
    make_df,
    with_colliding_columns,
)


def sources(spark, sizes):
    names = [name for name, size in sizes.items() for _ in range(size)]
    return make_df(spark, enumerate(names), "doc_id long, source string")


def assert_within_one_block(schedule, weights):
    total_weight = sum(weights.values())
    counts = Counter()
    for n_slots, source in enumerate(schedule, 1):
        counts[source] += 1
        assert all(
            abs(counts[name] - n_slots * weight / total_weight) < 1
            for name, weight in weights.items()
        )


@given(st.lists(st.integers(1, 30), min_size=1, max_size=8))
def test_source_lag_stays_below_one_block(shares):
    source_by_slot = {
        slot: source
        for source, slots in enumerate(mixing.compute_pfair_slots(shares))
        for slot in slots
    }
    schedule = [source_by_slot[slot] for slot in range(sum(shares))] * 2
    assert_within_one_block(
        schedule, {source: Fraction(share) for source, share in enumerate(shares)}
    )


def test_mixture_matches_earliest_deadline_first_reference(spark):
    weights = {"a": 0.5, "b": 0.3, "c": 0.15, "d": 0.05}
    sizes = {"a": 900, "b": 100, "c": 90, "d": 30}
    exact_weights = {name: Fraction(str(w)) for name, w in weights.items()}
    counts = Counter()
    expected = []
    while True:
        released = [
            name
            for name in exact_weights
            if counts[name] // exact_weights[name] <= len(expected)
        ]
        next_source = min(
            released, key=lambda name: -(-(counts[name] + 1) // exact_weights[name])
        )
        if counts[next_source] == sizes[next_source]:
            break
        counts[next_source] += 1
        expected.append(next_source)
    mixed_rows = mixing.mix(sources(spark, sizes), weights).collect()
    assert [row.source for row in mixed_rows] == expected
    assert len({row.doc_id for row in mixed_rows}) == len(mixed_rows)


def test_blocks_are_contiguous_and_scheduled_within_their_windows(spark):
    scheduled_df = mixing.schedule_mixture(
        sources(spark, {"a": 41, "b": 100}), {"a": 2, "b": 1}, block_rows=4
    )
    used_rows = scheduled_df.where("position IS NOT NULL").orderBy("position").collect()
    assert [row.position for row in used_rows] == list(range(60))
    assert all(
        row.release <= row.slot == row.position // 4 < row.deadline for row in used_rows
    )
    assert_within_one_block([row.source for row in used_rows[::4]], {"a": 2, "b": 1})


def test_sampling_depends_on_seed_not_partitioning(spark):
    df = sources(spark, {"a": 200, "b": 20})
    weights = {"a": 1, "b": 1}
    baseline = mixing.mix(df, weights).collect()
    assert mixing.mix(df.repartition(5), weights).collect() == baseline
    assert mixing.mix(df, weights, seed=1).collect() != baseline


def test_temperature_weights_downsample_only_large_sources(spark):
    df = sources(spark, {"big": 360, "small": 1, None: 39, "middle": 80, "even": 120})
    weights = dict(mixing.compute_temperature_weights(df).collect())
    assert weights == {"big": 208, "small": 1, None: 39, "middle": 80, "even": 120}
    # "big" gets the first slot of the second period; the source due next is exhausted.
    source_counts = Counter(row.source for row in mixing.mix(df, weights).collect())
    assert source_counts == weights | {"big": 209}


def test_single_row_source_is_included_in_large_mixture(spark):
    source_col = when(col("id") == 0, "tiny").otherwise((col("id") % 2).cast("string"))
    df = spark.range(150_001).withColumn("source", source_col)
    mixed_df = mixing.mix(df, mixing.compute_temperature_weights(df))
    assert mixed_df.where("source = 'tiny'").count() == 1


def test_many_equal_sources_are_fully_scheduled(spark):
    df = spark.range(100_001).withColumn("source", col("id").cast("string"))
    scheduled_df = mixing.schedule_mixture(df, mixing.compute_temperature_weights(df))
    assert sorted(scheduled_df.toArrow()["position"].to_pylist()) == list(
        range(100_001)
    )


@pytest.mark.parametrize("seed", range(5))
def test_range_partitioned_schedule_matches_sequential_schedule(
    spark, monkeypatch, seed
):
    monkeypatch.setattr(pfair, "SLOTS_PER_RANGE", 1)
    rng = random.Random(seed)
    shares = [rng.randint(1, 3 ** rng.randint(0, 6)) for _ in range(12)]
    sizes = [rng.choice([1, 1, 2, 40]) for _ in shares]
    source_keys = [
        (group, member) for group, size in enumerate(sizes) for member in range(size)
    ]
    slots_per_source = mixing.compute_pfair_slots(
        [shares[group] for group, _ in source_keys]
    )
    expected = [
        (group, block * sizes[group] + member, slot)
        for (group, member), slots in zip(source_keys, slots_per_source)
        for block, slot in enumerate(slots)
    ]
    schedule_df = pfair.build_schedule_table(
        spark, pfair.ShareGroups(shares, sizes, len(expected)), len(expected)
    )
    assert sorted(map(tuple, schedule_df.collect())) == sorted(expected)


def test_fine_grained_weights_do_not_exceed_source_sizes(spark):
    df = sources(spark, {"a": 101, "b": 97, "c": 7, "d": 1})
    source_counts = Counter(
        row.source
        for row in mixing.mix(df, {"a": 101, "b": 97, "c": 7, "d": 1}).collect()
    )
    assert source_counts == {"a": 101, "b": 97, "c": 7, "d": 1}


def test_large_mixture_matches_requested_weights(spark):
    weights = {"a": 250_001, "b": 49_000, "c": 1_099, "d": 199, "e": 5}
    total = sum(weights.values())
    source_dfs = [
        spark.range(size).withColumn("source", lit(name))
        for name, size in weights.items()
    ]
    pdf = mixing.schedule_mixture(
        reduce(DataFrame.union, source_dfs), weights
    ).toPandas()
    assert sorted(pdf["position"]) == list(range(total))
    assert ((pdf["release"] <= pdf["slot"]) & (pdf["slot"] < pdf["deadline"])).all()
    pdf = pdf.sort_values("position")
    for name, weight in weights.items():
        source_mask = (pdf["source"] == name).to_numpy()
        assert set(pdf["target_weight"][source_mask]) == {weight / total}
        assert (
            np.abs(
                source_mask.cumsum() * total - np.arange(1, total + 1) * weight
            ).max()
            < total
        )


def test_high_precision_weights_are_not_rounded(spark):
    weights = {"a": 2 / 3, "b": 1 / 3, "c": 1e-6 / 7}
    rows = mixing.schedule_mixture(
        sources(spark, {"a": 200, "b": 70, "c": 1}), weights
    ).collect()
    exact_weights = {name: Fraction(str(weight)) for name, weight in weights.items()}
    for row in rows:
        spacing = sum(exact_weights.values()) / exact_weights[row.source]
        assert (row.release, row.deadline) == (
            math.floor(row.block * spacing),
            math.ceil((row.block + 1) * spacing),
        )
    schedule = sorted(
        (row.position, row.source) for row in rows if row.position is not None
    )
    assert [source for _, source in schedule].count("b") == 70
    assert_within_one_block([source for _, source in schedule], exact_weights)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None),
        (1, "a", ""),
        (1, "a", ""),
        (2, "unweighted", "long " * 500_000),
    ]
    edge_case_df = with_colliding_columns(
        make_df(spark, rows, "doc_id long, source string, text string")
    )
    mixed_df = mixing.mix(edge_case_df, {"a": 2, None: 1, "unweighted": 0})
    assert_colliding_columns_preserved(mixed_df)
    assert collect_rows(mixed_df, "doc_id", "source", "text") == in_order(rows[:3])
    unused_df = mixing.schedule_mixture(edge_case_df, {"a": 1}).where(
        "position IS NULL"
    )
    assert collect_rows(unused_df, "source", "target_weight") == in_order(
        [(None, 0.0), ("unweighted", 0.0)]
    )


def test_empty_input_returns_empty_but_missing_source_raises(spark):
    empty_df = sources(spark, {})
    assert mixing.mix(empty_df, mixing.compute_temperature_weights(empty_df)).isEmpty()
    assert mixing.mix(empty_df, {"a": 1}).isEmpty()
    with pytest.raises(ValueError, match="typo"):
        mixing.mix(sources(spark, {"a": 1}), {"a": 1, "typo": 1})


def test_rejects_duplicate_source_weights(spark):
    weights_df = make_df(
        spark, [("a", 1), ("a", 1), ("b", 2)], "source string, weight int"
    )
    with pytest.raises(ValueError, match="several weights"):
        mixing.mix(sources(spark, {"a": 2, "b": 2}), weights_df)


def test_shuffles_full_rows_once_and_gives_same_result_without_broadcast(spark, capsys):
    mixed_df = mixing.mix(sources(spark, {"a": 900, "b": 100}), {"a": 3, "b": 1})
    mixed_df.explain()
    assert capsys.readouterr().out.count("- Exchange") == 1
    broadcast_result = mixed_df.collect()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert mixed_df.select("*").collect() == broadcast_result


def test_plan_matches_target_weights(spark, data_root):
    rows = (
        plans.source_mixture(spark, str(data_root / "sf0.01"))
        .orderBy("position")
        .collect()
    )
    weights = {row.source: row.target_weight for row in rows}
    assert len(rows) == 1_000
    assert_within_one_block([row.source for row in rows if row.used], weights)
