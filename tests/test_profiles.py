"""Tests for field profiling (row, null and distinct counts) on synthetic data."""

import pytest
from pyspark.sql.functions import col

from eventlake.quality.schemas import profile_fields
from eventlake.session import settings
from tests.builders import make_df
from tests.comparing import in_order, collect_rows

SCHEMA = "kind string, id string, repo struct<id: bigint, name: string>"
PATHS = ("id", "repo.id", "repo.name")

# Simulate high group cardinality: multiple tasks assign group IDs, and groups are not broadcast.
MANY_GROUPS_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("values", [{}, MANY_GROUPS_SETTINGS])
def test_counts_are_exact_with_nulls_duplicates_and_edge_case_strings(spark, values):
    rows = [
        *[("a", "1", {"id": 1, "name": "1"})] * 2,
        ("a", "01", {"id": 2**63 - 1, "name": "x"}),
        ("a", "1 ", {"id": 2**63 - 2, "name": "X"}),
        ("a", "", {"id": None, "name": ""}),
        *[(None, None, None)] * 2,
        (None, "1", {"id": 0, "name": None}),
        ("", None, None),
    ]
    with settings(spark, values):
        result = collect_rows(
            profile_fields(make_df(spark, SCHEMA, rows), col("kind"), PATHS)
        )
    counts = {
        "a": [(5, 0, 4), (5, 1, 3), (5, 0, 4)],
        None: [(3, 2, 1), (3, 2, 1), (3, 3, 0)],
        "": [(1, 1, 0)] * 3,
    }
    assert result == in_order(
        (kind, path, *stats)
        for kind in counts
        for path, stats in zip(PATHS, counts[kind])
    )


def test_empty_input_returns_empty_profile(spark):
    assert profile_fields(make_df(spark, SCHEMA, []), col("kind"), PATHS).isEmpty()
