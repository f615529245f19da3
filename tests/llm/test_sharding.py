"""Tests that the external shuffle gives a deterministic, uniform permutation split into balanced shards."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import col, create_map, desc, least, lit

from eventlake.llm import frames, plans
from eventlake.llm.sharding import shuffle_into_shards, write_shards
from eventlake.session import settings
from tests.comparing import in_order, query, collect_rows
from tests.llm.builders import (
    assert_colliding_columns_preserved,
    make_corpus,
    with_colliding_columns,
)


def make_numbered_docs(spark, count):
    return spark.range(count).select(
        col("id").alias("doc_id"), lit("text").alias("text")
    )


def assert_shards_balanced_and_contiguous(df, n_shards):
    shard_slots = collect_rows(df, "shard", "slot")
    sizes = Counter(shard for shard, _ in shard_slots)
    assert set(sizes) <= set(range(n_shards))
    assert max(sizes.values()) - min(sizes[shard] for shard in range(n_shards)) <= 1
    assert shard_slots == in_order(
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    )


def test_order_depends_on_seed_not_input_order_or_partition_count(spark):
    df = make_numbered_docs(spark, 1_003)
    baseline_df = shuffle_into_shards(df, 7, bucket_bytes=20_000)
    assert_shards_balanced_and_contiguous(baseline_df, 7)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun_rows = collect_rows(
            shuffle_into_shards(df.orderBy(desc("doc_id")), 7, bucket_bytes=20_000)
        )
    assert rerun_rows == collect_rows(baseline_df)
    assert rerun_rows != collect_rows(
        shuffle_into_shards(df, 7, seed=1, bucket_bytes=20_000)
    )


def test_shards_concatenate_shuffled_buckets_in_order(spark):
    df = make_numbered_docs(spark, 1_000)
    n_buckets = 7
    shuffled_df = shuffle_into_shards(df, 3, bucket_bytes=20_000)
    shard_order = [
        doc_id
        for *_, doc_id in sorted(collect_rows(shuffled_df, "shard", "slot", "doc_id"))
    ]
    keys = dict(collect_rows(frames.with_random_keys(df, 0), "row.doc_id", "lot"))
    bucket_order = sorted(
        keys, key=lambda doc_id: (keys[doc_id] % n_buckets, keys[doc_id])
    )
    assert [keys[doc_id] % n_buckets for doc_id in shard_order] == [
        keys[doc_id] % n_buckets for doc_id in bucket_order
    ]
    assert sorted(shard_order) == sorted(bucket_order) and shard_order != bucket_order


def test_output_position_is_independent_of_input_position(spark):
    shuffled_df = shuffle_into_shards(
        make_numbered_docs(spark, 20_000), 1, bucket_bytes=400_000
    )
    input_positions, output_positions = np.array(
        collect_rows(shuffled_df, "doc_id", "slot")
    ).T
    observed_counts = np.histogram2d(input_positions, output_positions, bins=10)[0]
    # The 99.9th percentile of chi-square with 81 degrees of freedom.
    assert ((observed_counts - 200) ** 2 / 200).sum() < 126


def test_heavily_duplicated_row_is_spread_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(frames, "COPIES_PER_CHUNK", 400)
    df = make_numbered_docs(spark, 3_000).withColumn(
        "doc_id", least("doc_id", lit(2_000))
    )
    shuffled_df = shuffle_into_shards(df, 4, bucket_bytes=20_000)
    assert_shards_balanced_and_contiguous(shuffled_df, 4)
    duplicates_per_shard = Counter(
        shard for (shard,) in collect_rows(shuffled_df.where("doc_id = 2000"), "shard")
    )
    assert (
        sum(duplicates_per_shard.values()) == 1_000
        and max(duplicates_per_shard.values()) < 320
    )


def test_edge_case_rows_are_written_in_slot_order(spark, tmp_path):
    rows = [(None, None), (1, ""), (2, "x"), (2, "x"), (3, "long " * 1_000_000)]
    edge_case_df = with_colliding_columns(make_corpus(spark, rows), "shard").withColumn(
        "tags", create_map(lit(1), "text")
    )
    written_df = write_shards(
        edge_case_df, str(tmp_path / "shards"), 2, bucket_bytes=1_000_000
    )
    assert_colliding_columns_preserved(written_df)
    assert_shards_balanced_and_contiguous(written_df, 2)
    assert collect_rows(written_df, "doc_id", "text") == in_order(rows)
    part_files = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    assert [
        slot for path in part_files for slot in pq.read_table(path)["slot"].to_pylist()
    ] == [0, 1, 2]


def test_handles_fewer_rows_than_shards_and_empty_input(spark, tmp_path):
    assert_shards_balanced_and_contiguous(
        shuffle_into_shards(make_numbered_docs(spark, 3), 16), 16
    )
    assert write_shards(make_corpus(spark, []), str(tmp_path / "none"), 16).isEmpty()


def test_physical_plan_has_no_python_udfs(spark, capsys):
    shuffle_into_shards(make_numbered_docs(spark, 10), 2).explain()
    plan = capsys.readouterr().out
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))


def test_plan_round_trips_every_text(spark, data_root):
    sample_dir = data_root / "sf0.01"
    result_df = plans.shuffled_shards(spark, str(sample_dir))
    assert_shards_balanced_and_contiguous(result_df, 16)
    texts = collect_rows(
        query(sample_dir, "SELECT doc_id, encode(text) FROM documents")
    )
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert collect_rows(result_df, "doc_id", "size", "text_crc32") == in_order(expected)
