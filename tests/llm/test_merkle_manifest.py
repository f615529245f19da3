"""Tests for the dataset manifest against a pure-Python reference Merkle tree."""

import hashlib
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from eventlake.llm import merkle_manifest
from eventlake.llm.merkle_manifest import (
    TreeLayout,
    Manifest,
    RootMismatchError,
    verify_inclusion_proofs,
)
from tests.comparing import in_order, collect_rows
from tests.llm.builders import (
    assert_colliding_columns_preserved,
    make_df,
    with_colliding_columns,
)

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_hash(row) -> str:
    return sha(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        ]
    )


def build_merkle_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root and an inclusion proof for each leaf."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_idx, proof in enumerate(proofs):
            siblings, offset = (
                sibling_groups[leaf_idx // span // fanout],
                leaf_idx // span % fanout,
            )
            proof.append(
                {
                    "left": "".join(siblings[:offset]),
                    "right": "".join(siblings[offset + 1 :]),
                }
            )
        nodes, span = [sha(*siblings) for siblings in sibling_groups], span * fanout
    return nodes[0], proofs


def expected_proofs(rows, fanout: int = 3) -> list[tuple]:
    def sort_key(row):
        doc_id, source = row[:2]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id,
            leaf_hash(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        build_merkle_tree([leaf_hash(row) for row in group], fanout)
        for group in source_groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return in_order(
        (*row[:2], leaf_hash(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    )


def made_up(sizes) -> list[tuple]:
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        (n * 37 % 1009 - 500, source, "en", n, f"é\n{n}")
        for n, source in enumerate(sources)
    ]


@pytest.mark.parametrize(("fanout", "block_levels"), [(3, 5), (3, 2), (2, 3)])
def test_proofs_match_reference_for_any_block_height(spark, fanout, block_levels):
    sizes = {None: 4, "": 1, "Z": 2, "a": 3, "é": 9, "～": 10, "😀": 81, "hot": 244}
    rows = made_up(sizes | {"b": 28, "c": 82})
    layout = TreeLayout(fanout=fanout, block_levels=block_levels)
    manifest = merkle_manifest.build_manifest(make_df(spark, rows, SCHEMA), layout)
    assert collect_rows(manifest.proofs()) == expected_proofs(rows, fanout)
    max_level_length = manifest.blocks.agg(F.max(length(col("levels")[0]))).first()[0]
    assert max_level_length == 64 * layout.block_nodes


def test_saved_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    rows = [(n, "s", "en", 1, "x") for n in range(6)]
    original = merkle_manifest.build_manifest(make_df(spark, rows, SCHEMA))
    original.write(str(tmp_path / "manifest"))
    manifest = Manifest.read(spark, str(tmp_path / "manifest"))
    # Simulate tampering: change a text and a source, null a field, delete a row and insert another.
    tampered_rows = [
        rows[0],
        (1, "s", "en", 1, "y"),
        (2, "t", "en", 1, "x"),
        (3, "s", None, 1, "x"),
    ]
    result_df = manifest.verify(
        make_df(spark, [*tampered_rows, rows[5], (9, "s", "en", 1, "x")], SCHEMA)
    )
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert {doc_id for doc_id, row in rows_by_id.items() if row.verified} == {0, 5}
    assert rows_by_id[0].folded_root == manifest.root() == expected_proofs(rows)[0][4]
    assert rows_by_id[1].folded_root not in (None, manifest.root())
    assert (rows_by_id[4].folded_root, rows_by_id[9].leaf, len(rows_by_id)) == (
        None,
        None,
        7,
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None,) * 5,
        (None, None, "", 0, ""),
        (1, "a", "en", 2, "long " * 1_000_000),
    ]
    rows += [(2, "a", "-", 1, "same")] * 3 + [(2, "a", None, 1, "same")]
    edge_case_df = with_colliding_columns(
        make_df(spark, rows, SCHEMA), "leaf", "tree", "root", "proof", "levels"
    )
    result_df = merkle_manifest.build_manifest(edge_case_df).verify(edge_case_df)
    expected = [(*row, row[4], True) for row in expected_proofs(rows)]
    assert collect_rows(result_df) == in_order(expected)


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark):
    row = (1, "a", "en", 0, "")
    single_row_manifest = merkle_manifest.build_manifest(make_df(spark, [row], SCHEMA))
    assert collect_rows(single_row_manifest.proofs()) == [
        (1, "a", *[leaf_hash(row)] * 3, [])
    ]
    empty_df = make_df(spark, [], SCHEMA)
    empty_manifest = merkle_manifest.build_manifest(empty_df)
    assert empty_manifest.root() is None and empty_manifest.verify(empty_df).isEmpty()
    assert collect_rows(empty_manifest.changes_since(single_row_manifest)) == [
        (1, "removed", 0, 1)
    ]


def test_incremental_update_matches_rebuild_and_diffs_without_text(spark):
    rows = made_up({None: 4, "quiet": 20, "busy": 40, "gone": 1})
    duplicate_row = (2_000, "busy", "en", 1, "twice")
    null_id_row = (None, "busy", None, None, None)
    before = [*rows, duplicate_row, duplicate_row, null_id_row]
    # Synthetic upserts: a text edit, a move to a new source, a no-op, one duplicate fewer and a new row.
    upserts = [
        (*rows[30][:4], "edited"),
        (rows[31][0], "new", *rows[31][2:]),
        rows[32],
        duplicate_row,
    ]
    upserts += [(-900, None, "en", 0, "")] * 2
    deletes = [(rows[-1][0],), (None,), (None,), (7_777,), (2_000,)]
    affected_ids = {row[0] for row in upserts + deletes}
    after = [row for row in before if row[0] not in affected_ids] + upserts

    old_manifest = merkle_manifest.build_manifest(
        make_df(spark, before, SCHEMA), TreeLayout(block_levels=2)
    )
    upserts_df = with_colliding_columns(make_df(spark, upserts, SCHEMA), "leaf", "tree")
    new_manifest = old_manifest.updated(
        upserts_df, make_df(spark, deletes, "doc_id long")
    )
    assert collect_rows(new_manifest.proofs()) == expected_proofs(after)

    added, removed = (
        Counter(row[0] for row in (Counter(left) - Counter(right)).elements())
        for left, right in ((after, before), (before, after))
    )
    change_types = {
        (True, False): "added",
        (False, True): "removed",
        (True, True): "changed",
    }
    expected = [
        (key, change_types[key in added, key in removed], added[key], removed[key])
        for key in added | removed
    ]
    assert (
        collect_rows(new_manifest.changes_since(old_manifest)) == in_order(expected)
        and len(expected) == 6
    )
    with pytest.raises(ValueError, match="different fields"):
        new_manifest.changes_since(
            Manifest(old_manifest.entries, old_manifest.blocks, TreeLayout(["text"]))
        )


def test_trusted_root_detects_tampered_manifest(spark):
    rows = made_up({"a": 5, None: 2})
    # Simulate tampering: forge a text and rebuild the blocks so that it passes verification.
    forged_df = make_df(spark, [(*rows[0][:4], "forged"), *rows[1:]], SCHEMA)
    original = merkle_manifest.build_manifest(make_df(spark, rows, SCHEMA))
    trusted_root = expected_proofs(rows)[0][4]
    tampered = Manifest(
        original.entries,
        merkle_manifest.build_manifest(forged_df).blocks,
        original.layout,
    )
    assert (rows[0][0], True) in collect_rows(
        tampered.verify(forged_df), "doc_id", "verified"
    )
    result_df = tampered.authenticated(trusted_root).verify(forged_df)
    assert collect_rows(result_df.filter("NOT verified"), "doc_id") == [rows[0][:1]]
    for truncated_entries in (
        original.entries.filter("place != 4"),
        original.entries.limit(0),
    ):
        with pytest.raises(RootMismatchError):
            Manifest(truncated_entries, original.blocks, original.layout).authenticated(
                trusted_root
            )


def test_inclusion_proofs_verify_subset_using_only_root(spark):
    edge_case_rows = [
        (None,) * 5,
        (1, "a", "", 0, ""),
        (2, "b", "en", 0, "x" * 1_000_000),
    ]
    rows = [*made_up({"a": 12, "b": 1}), *edge_case_rows, edge_case_rows[1]]
    manifest = merkle_manifest.build_manifest(
        make_df(spark, rows, SCHEMA), TreeLayout(block_levels=1)
    )
    unknown_row = (1, "a", "", 0, "unknown")
    root = expected_proofs(rows)[0][4]
    subset_df = make_df(
        spark, [rows[7], *edge_case_rows, edge_case_rows[1], unknown_row], SCHEMA
    )
    proofs_df = manifest.with_proofs(
        with_colliding_columns(subset_df, "leaf", "proof", "verified")
    )
    result_df = verify_inclusion_proofs(proofs_df, root)
    assert_colliding_columns_preserved(result_df)
    actual = collect_rows(result_df, *TreeLayout().fields, "proof", "verified")
    assert len(actual) == 6 and [row for row in actual if not row[6]] == [
        (*unknown_row, None, False)
    ]
    expected = [(leaf, proof) for _, _, leaf, _, _, proof in expected_proofs(rows)]
    assert all((leaf_hash(row[:5]), row[5]) in expected for row in actual if row[6])
    assert (
        verify_inclusion_proofs(proofs_df.withColumn("lang", lit("xx")), root)
        .filter("verified")
        .isEmpty()
    )
    assert verify_inclusion_proofs(
        manifest.with_proofs(subset_df.limit(0)), root
    ).isEmpty()


def test_rejects_proof_that_uses_leaf_as_internal_node(spark):
    # Simulate a forgery: the proof wraps the forged leaf hash in the serialized fields of a genuine row.
    forged_row = (9, "s", "en", 1, "forged")
    root = leaf_hash((1, "s", "en", 1, leaf_hash(forged_row)))
    schema = f"{SCHEMA}, proof array<struct<left: string, right: string>>"
    forged_df = make_df(spark, [(*forged_row, [("1:11:s2:en1:164:", "")])], schema)
    computed_root = merkle_manifest.compute_root_from_proof(
        lit(leaf_hash(forged_row)), col("proof")
    )
    assert collect_rows(forged_df.select(computed_root.alias("root"))) == [(root,)]
    assert collect_rows(verify_inclusion_proofs(forged_df, root), "verified") == [
        (False,)
    ]
