"""Tests for document fingerprints and Merkle tree diffs against a pure-Python reference."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from eventlake.llm import fingerprints
from tests.comparing import in_order, collect_rows
from tests.llm.builders import (
    assert_colliding_columns_preserved,
    make_corpus,
    make_df,
    with_colliding_columns,
)


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def split_sentences(text: str) -> list[str]:
    return re.split(r"[.\n]", text)


def root_of(text: str | None) -> str:
    sections = [[]]
    for paragraph in (text or "").split("\n"):
        sections[-1].append(digest(paragraph))
        if digest(paragraph)[0] in "01" or not paragraph.strip(" \t\r"):
            sections.append([])
    return digest(*[digest(*section) for section in sections if section])


def sentence_similarity(old: str, new: str) -> float:
    shared = Counter(split_sentences(old)) & Counter(split_sentences(new))
    return (
        2
        * sum(len(sentence) + 1 for sentence in shared.elements())
        / (len(old + new) + 2)
    )


def test_roots_similarity_and_edits_match_python_reference(spark):
    rng = random.Random(0)
    fragments = [
        "One.",
        "Two! ",
        "é😀",
        ".",
        "?",
        " ",
        "\t",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "\n\n",
        "x",
    ]
    text_pairs = [("", ""), ("", "a"), ("a\nb\n", "b\na\n")]
    for _ in range(300):
        old = rng.choices(fragments, k=rng.randrange(80))
        start = rng.randrange(len(old) + 1)
        new = (
            old[:start] + rng.choices(fragments, k=rng.randrange(3)) + old[start + 2 :]
        )
        text_pairs.append(("".join(old), "".join(new)))
    tree_cols = [
        fingerprints.build_merkle_tree(name).alias(f"{name}_tree")
        for name in ("old", "new")
    ]
    result_df = make_df(spark, text_pairs, "old string, new string").select(
        "*", *tree_cols
    )
    result_df = fingerprints.with_tree_diff(result_df, "old_tree", "new_tree", "change")
    for old, new, old_tree, new_tree, (similarity, edits) in result_df.collect():
        assert (old_tree.root, new_tree.root) == (root_of(old), root_of(new))
        assert (old_tree.root == new_tree.root) == (old == new)
        assert similarity == pytest.approx(sentence_similarity(old, new))
        for is_new, (text, other) in enumerate([(old, new), (new, old)]):
            edited_sentences = [
                text[start : start + length]
                for side, start, length in edits
                if side == is_new
            ]
            assert Counter(edited_sentences) == Counter(
                split_sentences(text)
            ) - Counter(split_sentences(other))


def test_locates_edit_from_stored_tree_without_original_text(spark, tmp_path):
    lines = [f"Line {number} begins. It ends.\n" for number in range(50_000)]
    old = "".join(lines)
    new = old.replace("Line 31000 begins. ", "Something else. ")
    previous_df = fingerprints.with_fingerprints(make_corpus(spark, [(1, old)])).drop(
        "text"
    )
    previous_df.write.parquet(str(tmp_path / "trees"))
    stored_df = spark.read.parquet(str(tmp_path / "trees"))
    diff_df = fingerprints.with_edits(make_corpus(spark, [(1, new)]), stored_df)
    sections_col = col("tree.sections.hashes").alias("sections")
    new_row = diff_df.select("edits", sections_col).first()
    old_row = stored_df.select(sections_col).first()
    start = old.index("Line 31000 ")
    assert list(map(tuple, new_row.edits)) == [(False, start, 17), (True, start, 14)]
    assert (
        len(new_row.sections) > 5_000
        and len(set(new_row.sections) - set(old_row.sections)) <= 2
    )


def test_handles_edge_case_rows(spark):
    long_text = "again. " * 100_000
    previous_rows = [
        (1, None),
        (2, "a"),
        (2, "a"),
        (3, long_text),
        (None, "x"),
        (5, "b"),
        (5, "c"),
    ]
    min_root_text = min("bc", key=root_of)
    rows = [
        (1, ""),
        (2, None),
        (2, None),
        (3, long_text + "again. "),
        (None, "x"),
        (4, "y"),
        (5, min_root_text),
    ]
    previous_df = fingerprints.with_fingerprints(
        with_colliding_columns(make_corpus(spark, previous_rows), "tree")
    )
    edge_case_df = with_colliding_columns(
        make_corpus(spark, rows), "before", "edits", "fingerprint"
    )
    diff_df = fingerprints.with_edits(edge_case_df, previous_df)
    assert_colliding_columns_preserved(diff_df)
    similarities = [1.0, 0.0, 0.0, 1 - 7 / 1_400_009, None, None, 1.0]
    expected = [
        (doc_id, root_of(text), similarity)
        for (doc_id, text), similarity in zip(rows, similarities)
    ]
    assert collect_rows(diff_df, "doc_id", "fingerprint", "likeness") == in_order(
        expected
    )
    assert fingerprints.with_edits(edge_case_df.limit(0), previous_df).isEmpty()


def test_physical_plan_has_no_python_udfs_or_shuffle(spark, data_root, capsys):
    documents = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    fingerprints.with_fingerprints(documents).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
