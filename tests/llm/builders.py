"""Builders for small test corpora. All texts and addresses are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names of the operators' intermediate and output columns, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "row",
    "key",
    "lot",
    "copy",
    "place",
    "count",
    "node",
    "group",
    "bucket",
    "block",
    "turn",
    "share",
    "words",
    "home",
    "facts",
    "_other_key",
    "a.b",
)


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with at most three partitions."""
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of documents with ``doc_id`` and ``text`` columns."""
    return make_df(spark, rows, "doc_id long, text string")


def with_colliding_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a column with the value ``"mine"`` for each colliding name and each extra name."""
    return df.select(
        "*",
        *[lit("mine").alias(name) for name in (*COLLIDING_COLUMN_NAMES, *extra_names)],
    )


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    """Assert that each default column from ``with_colliding_columns`` appears once, unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    distinct_rows = (
        df.select(*[f"`{name}`" for name in COLLIDING_COLUMN_NAMES])
        .distinct()
        .collect()
    )
    assert [set(row) for row in distinct_rows] == [{"mine"}]


def random_words(seed: int, length: int, vocabulary: int = 5_000) -> list[str]:
    """Generate ``length`` random words from a vocabulary of the given size."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def connected_component_ids(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the minimum ID in each node's connected component. ``edges`` index into ``ids``."""
    labels = list(ids)
    edges = list(edges)
    changed = True
    while changed:
        changed = False
        for left, right in edges:
            if labels[left] != labels[right]:
                labels[left] = labels[right] = min(labels[left], labels[right])
                changed = True
    return labels
