"""Tests for the corpus pipeline on injected defects, edge-case rows and empty input."""

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from eventlake.llm.frames import stored
from tests.comparing import in_order, query, collect_rows
from tests.llm.builders import (
    assert_colliding_columns_preserved,
    make_df,
    random_words,
    with_colliding_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_its_injected_defects(spark, data_root):
    sample_dir = data_root / "sf0.01"
    clean_text_sql = (
        "SELECT text FROM documents JOIN labels USING (doc_id) WHERE quality = 1"
    )
    clean_text_sql += " AND n_chars > 900"
    words = " ".join(
        text for (text,) in collect_rows(query(sample_dir, clean_text_sql))
    ).split()[::7]
    first, second, third, passage = (
        " ".join(words[start : start + 600]) for start in range(0, 2_400, 600)
    )
    passage = " ".join(passage.split()[:60])
    injected_texts = {
        10_001: first,
        10_002: first,
        10_003: first + " end",
        10_004: f"{second}\n{passage}",
        10_005: f"{passage}\n{third}",
        # Synthetic low-quality text.
        10_006: "### ".join(second.split()),
    }
    rows = [
        (doc_id, text, "en", "planted", len(text))
        for doc_id, text in injected_texts.items()
    ]
    docs = spark.read.parquet(str(sample_dir / "documents.parquet")).union(
        make_df(spark, rows, SCHEMA)
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(sample_dir)))
        assert (
            docs.schema.simpleString()
            == make_df(spark, [], SCHEMA).schema.simpleString()
        )
        stage_outputs.append(
            dict(collect_rows(docs.filter("source = 'planted'"), "doc_id", "text"))
        )
    assert stage_outputs[0].keys() == injected_texts.keys() - {10_006}
    assert stage_outputs[1].keys() == {10_001, 10_004, 10_005}
    assert (
        stage_outputs[2]
        == stage_outputs[3]
        == {10_001: first, 10_004: second + "\n", 10_005: third}
    )
    assert docs.filter(col("n_chars") != length("text")).isEmpty()


LONG_TEXT = " ".join(random_words(0, 100_000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "same row"),
    (3, "same row"),
    (None, LONG_TEXT),
]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality", EDGE_CASE_ROWS),
        ("near_duplicates", [(1, None), (3, "same row"), (None, LONG_TEXT)]),
        ("repeated_passages", EDGE_CASE_ROWS),
        ("mixing", EDGE_CASE_ROWS),
        ("tokens", [(1, False), (2, False), (3, True), (3, True), (None, True)]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, data_root, name, expected
):
    # Offset the IDs so they do not match any labels in the sample data.
    rows = [
        (doc_id and doc_id - 100, text, None, None, None)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    edge_case_df = with_colliding_columns(
        make_df(spark, rows, SCHEMA), "score", "removed", "position", "n_words"
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    sample_dir = str(data_root / "sf0.001")
    result_df = stored(stage(spark, edge_case_df, sample_dir))
    assert_colliding_columns_preserved(result_df)
    output_expr = "n_tokens > 0" if name == "tokens" else "text"
    assert collect_rows(result_df.selectExpr("doc_id + 100", output_expr)) == in_order(
        expected
    )
    assert (
        result_df.columns == edge_case_df.columns
        or stage is corpus_pipeline.encode_tokens
    )
    assert stage(spark, edge_case_df.limit(0), sample_dir).isEmpty()


def test_end_to_end_run_produces_tokens_that_round_trip(spark, data_root):
    result_df = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    rows = collect_rows(result_df, "doc_id", "round_trips", "n_tokens")
    assert 120 < len({doc_id for doc_id, *_ in rows}) == len(rows) < 200
    assert all(round_trips and n_tokens > 0 for _, round_trips, n_tokens in rows)
