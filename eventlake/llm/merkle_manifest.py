"""Merkle manifest of a dataset: a single root hash plus an inclusion proof for every row.

Each source has a Merkle tree over its rows, and a top-level tree combines the per-source roots
(*subroots*). Trees are split into aligned blocks of ``fanout ** block_levels`` nodes. A block
stores each level as one string of concatenated hex digests, so a parent is the hash of a
fixed-width substring and a node's siblings are the adjacent substrings. The block roots become the
input nodes of the next tier of blocks.

A task holds at most one block regardless of source size, and the proof suffix shared by a block's
rows is stored once. Document text is hashed map-side and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    forall,
    greatest,
    length,
    lit,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from eventlake.functions.expressions import let
from eventlake.llm.frames import attach, stored, unpack_row, with_row_numbers
from eventlake.operators.joins import lookup
from eventlake.storage import files

DIGEST_WIDTH = 64

_PROOF_SCHEMA = "array<struct<left: string, right: string>>"
_DIGESTS_PATTERN = rf"\A(?:[0-9a-f]{{{DIGEST_WIDTH}}})*+\z"


class RootMismatchError(ValueError):
    """Raised when a manifest's entries do not hash to the published root."""


@dataclass(frozen=True)
class TreeLayout:
    """Tree settings: the ``fields`` hashed into a leaf, children per node and levels per block.

    ``block_levels`` only affects how the work is partitioned; it never changes a digest.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    fanout: int = 3
    block_levels: int = 5

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.block_levels < 1:
            raise ValueError(
                "A tree needs a fanout of at least 2, and a block at least one level."
            )

    @property
    def block_nodes(self) -> int:
        """The number of nodes in the lowest level of a full block."""
        return self.fanout**self.block_levels


@dataclass(frozen=True)
class Manifest:
    """Per-row ``entries`` and the leaf-tier ``blocks`` with their proofs up to the root."""

    entries: DataFrame
    blocks: DataFrame
    layout: TreeLayout

    def root(self) -> str | None:
        """Return the dataset's root hash, or None if the dataset is empty."""
        return next((row.root for row in self.blocks.select("root").take(1)), None)

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof`` per row.

        A proof lists the ``left`` and ``right`` sibling hashes at each level, from leaf to root.
        """
        return self._proven(self.entries)

    def verify(self, documents: DataFrame) -> DataFrame:
        """Verify ``documents``, returning ``proofs`` plus ``folded_root`` and ``verified``.

        Each entry's root is recomputed from the document with the same ``doc_id``, preferring one
        with a matching leaf hash if there are several. If the document is missing, ``folded_root``
        is null. An id missing from the manifest is returned once, with nulls in the other columns.
        Both cases fail verification. Ids are matched null-safely.
        """
        doc_leaves = stored(
            _build_leaves(documents, self.layout).select("doc_id", "leaf").distinct()
        )
        match_leaves = doc_leaves.withColumn("fitting", col("leaf"))
        leaf_by_id = doc_leaves.groupBy("doc_id").agg(F.min("leaf").alias("other"))
        joined = lookup(self.entries, match_leaves, ["doc_id", "leaf"], "left")
        joined = lookup(joined, leaf_by_id, ["doc_id"], "left")
        joined = joined.select(
            *self.entries.columns, coalesce("fitting", "other").alias("tried")
        )
        recomputed = self._proven(
            joined,
            compute_root_from_proof(col("tried"), col("proof")).alias("folded_root"),
        )
        unmatched = lookup(
            leaf_by_id,
            self.entries.select("doc_id").distinct(),
            ["doc_id"],
            "left_anti",
        )
        verified = coalesce(col("folded_root") == col("root"), lit(False))
        result = recomputed.unionByName(
            unmatched.select("doc_id"), allowMissingColumns=True
        )
        return result.withColumn("verified", verified)

    def authenticated(self, root: str | None) -> Manifest:
        """Rebuild the manifest from its leaves, raising unless they hash to the trusted ``root``.

        ``verify`` trusts the manifest, so anyone who can modify both the manifest and the data
        could forge or drop a row undetected. Call this first with a separately stored root. No
        document text is read.
        """
        rebuilt = _build_manifest_from_leaves(
            self.entries.select("doc_id", "tree", "leaf"), self.layout
        )
        if (actual_root := rebuilt.root()) != root:
            raise RootMismatchError(
                f"The entries give the root {actual_root}, not {root}."
            )
        return rebuilt

    def with_proofs(self, documents: DataFrame) -> DataFrame:
        """Add each row's ``proof`` so that ``verify_inclusion_proofs`` only needs the root.

        All rows are returned. Duplicates share the proof of their first occurrence, and rows
        missing from the manifest get null. Proofs are built only for the given rows.
        """
        leaf = leaf_hash(self.layout.fields)
        doc_leaves = stored(documents.select(leaf.alias("leaf")).distinct())
        entries = lookup(self.entries, doc_leaves, ["leaf"], "left_semi")
        first_entries = entries.groupBy("leaf").agg(
            F.min(struct("tree", "place")).alias("first")
        )
        proofs = _with_proofs(
            first_entries.select("leaf", "first.*"), self.blocks, self.layout
        )
        return attach(documents, leaf, proofs.select(col("leaf").alias("key"), "proof"))

    def updated(self, upserts: DataFrame, deletes: DataFrame | None = None) -> Manifest:
        """Incrementally build the next release's manifest without reading unchanged text.

        The result matches a full ``build_manifest``. Rows in ``upserts``, including duplicates,
        replace all rows with the same ``doc_id`` or are inserted. Other rows are dropped if their
        id is in ``deletes``. Ids are matched null-safely, and an empty change set produces an
        identical manifest.
        """
        leaves = stored(_build_leaves(upserts, self.layout))
        affected_ids = leaves.select("doc_id")
        if deletes is not None:
            affected_ids = affected_ids.union(deletes.select("doc_id"))
        unchanged = lookup(
            self.entries, affected_ids.distinct(), ["doc_id"], "left_anti"
        )
        return _build_manifest_from_leaves(
            stored(unchanged.select(leaves.columns).union(leaves)), self.layout
        )

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return each ``doc_id`` changed since a ``previous`` release, using only the manifests.

        ``gained`` and ``lost`` count the rows added and removed, including duplicates. ``change``
        is ``added`` if no rows were removed, ``removed`` if none were added, and ``changed``
        otherwise. Leaves are compared only for blocks whose roots differ. Either release may be
        empty; identical releases produce no rows.
        """
        if list(self.layout.fields) != list(previous.layout.fields):
            raise ValueError("Leaves that cover different fields cannot be compared.")

        def get_changed_block_leaves(
            left: Manifest, right: Manifest, sign: int
        ) -> DataFrame:
            left_roots, right_roots = (
                side.blocks.select("tree", "block", _block_root().alias("top"))
                for side in (left, right)
            )
            changed_blocks = stored(
                lookup(left_roots, right_roots, left_roots.columns, "left_anti")
            )
            entries = left.entries.select("doc_id", "leaf", "tree", _block(left.layout))
            block_entries = lookup(
                entries, changed_blocks, ["tree", "block"], "left_semi"
            )
            return block_entries.select("doc_id", "leaf", lit(sign).alias("net"))

        deltas = get_changed_block_leaves(self, previous, 1).union(
            get_changed_block_leaves(previous, self, -1)
        )
        net = col("net")
        net_changes = (
            deltas.groupBy("doc_id", "leaf")
            .agg(F.sum(net).alias("net"))
            .filter(net != 0)
        )
        added, removed = (F.sum(greatest(count, lit(0))) for count in (net, -net))
        change_type = (
            when(removed == 0, "added").when(added == 0, "removed").otherwise("changed")
        )
        agg_exprs = (
            change_type.alias("change"),
            added.alias("gained"),
            removed.alias("lost"),
        )
        return net_changes.groupBy("doc_id").agg(*agg_exprs)

    def write(self, path: str) -> None:
        """Write the manifest to a new directory. It is readable only once the write completes."""
        self.entries.write.parquet(files.join(path, "entries"), compression="zstd")
        self.blocks.write.parquet(files.join(path, "blocks"), compression="zstd")
        spark = self.entries.sparkSession
        files.write_json(spark, files.join(path, "layout.json"), asdict(self.layout))

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Manifest:
        """Load a manifest that ``write`` saved to ``path``."""
        layout = TreeLayout(**files.read_json(spark, files.join(path, "layout.json")))
        tables = (
            spark.read.parquet(files.join(path, name)) for name in ("entries", "blocks")
        )
        return cls(*tables, layout)

    def _proven(self, entries: DataFrame, *extra_cols: Column) -> DataFrame:
        return _with_proofs(entries, self.blocks, self.layout).select(
            "doc_id",
            col("tree").alias("source"),
            "leaf",
            "subroot",
            "root",
            "proof",
            *extra_cols,
        )


def build_manifest(documents: DataFrame, layout: TreeLayout = TreeLayout()) -> Manifest:
    """Build a manifest from rows with a ``doc_id``, a ``source`` and the layout's fields.

    Within a source, leaves are sorted by id (nulls first), then by leaf hash; each duplicate row
    gets its own leaf. Subroots are sorted bytewise by source, nulls first. Each group of ``fanout``
    consecutive nodes is hashed with SHA-256, including a trailing group of one, until a single node
    remains. A source with one leaf uses it as its subroot. Other columns are ignored, text is
    hashed in full regardless of length, and empty input produces a manifest with no entries.
    """
    return _build_manifest_from_leaves(stored(_build_leaves(documents, layout)), layout)


def verify_inclusion_proofs(
    documents: DataFrame, root: str, layout: TreeLayout = TreeLayout()
) -> DataFrame:
    """Add a ``verified`` flag for whether each row and its ``proof`` hash to ``root``.

    Proofs may be untrusted. A proof fails if it is null or contains anything but complete digests,
    since a row whose text embeds a digest could otherwise be presented as an internal node. All
    rows are returned, and no shuffle is needed.
    """

    def has_valid_digests(step: Column) -> Column:
        return step["left"].rlike(_DIGESTS_PATTERN) & step["right"].rlike(
            _DIGESTS_PATTERN
        )

    is_valid = forall("proof", has_valid_digests) & (
        compute_root_from_proof(leaf_hash(layout.fields), col("proof")) == root
    )
    verified = coalesce(is_valid, lit(False)).alias("verified")
    return unpack_row(documents.select(struct("*").alias("row"), verified), "verified")


def leaf_hash(fields: Sequence[str]) -> Column:
    """Hash the fields with SHA-256, encoding each as ``<byte length>:<value>`` or ``-`` if null."""
    values = [col(name).cast("string") for name in fields]
    prefixed = [
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    ]
    return sha2(concat(*[coalesce(field, lit("-")) for field in prefixed]), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from a leaf and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def concat_sibling_hashes(proof: Column) -> Column:
    """Concatenate a proof's sibling hashes into one string, level by level and left to right."""
    return array_join(
        transform(proof, lambda step: concat(step["left"], step["right"])), ""
    )


def _build_leaves(documents: DataFrame, layout: TreeLayout) -> DataFrame:
    tree = col("source").cast("string").alias("tree")
    return documents.select("doc_id", tree, leaf_hash(layout.fields).alias("leaf"))


def _build_manifest_from_leaves(leaves: DataFrame, layout: TreeLayout) -> Manifest:
    entries = stored(with_row_numbers(leaves, ["tree"], ["doc_id", "leaf"]))
    source_tiers = _build_tiers(entries.withColumnRenamed("leaf", "node"), layout)

    source_roots = source_tiers[-1].select(
        col("tree").alias("source"), _block_root().alias("node")
    )
    subroots = stored(
        with_row_numbers(source_roots.withColumn("tree", lit("")), ["tree"], ["source"])
    )
    global_tiers = _build_tiers(subroots, layout)

    global_root = global_tiers[-1].select(
        "tree", array().cast(_PROOF_SCHEMA).alias("proof"), _block_root().alias("root")
    )
    subroot_proofs = _with_proofs(
        subroots, _propagate_proofs(global_tiers, global_root, layout), layout
    ).select(col("source").alias("tree"), col("node").alias("subroot"), "proof", "root")
    return Manifest(
        entries, stored(_propagate_proofs(source_tiers, subroot_proofs, layout)), layout
    )


def _build_tiers(nodes: DataFrame, layout: TreeLayout) -> list[DataFrame]:
    """Build tiers of blocks bottom-up until each ``tree`` is reduced to a single block."""
    leaf_counts = stored(nodes.groupBy("tree").agg(F.count("*").alias("leaves")))
    max_leaves = leaf_counts.agg(F.max("leaves")).first()[0] or 0
    sorted_nodes = sort_array(collect_list(struct("place", "node")))
    # Cast to binary, because indexing into a string requires a scan from its start.
    base_level = array_join(sorted_nodes["node"], "").cast("binary").alias("lowest")
    tiers: list[DataFrame] = []
    while not tiers or layout.block_nodes ** len(tiers) < max_leaves:
        blocks = lookup(
            nodes.groupBy("tree", _block(layout)).agg(base_level), leaf_counts, ["tree"]
        )
        levels = _build_block_levels(len(tiers) * layout.block_levels, layout).alias(
            "levels"
        )
        tiers.append(stored(blocks.select("tree", "block", levels)))
        nodes = tiers[-1].select(
            "tree", col("block").alias("place"), _block_root().alias("node")
        )
    return tiers


def _build_block_levels(height: int, layout: TreeLayout) -> Column:
    """Build a block's levels from its ``lowest`` level at ``height``, stopping at the tree root."""
    group_width = layout.fanout * DIGEST_WIDTH

    def compute_parent_level(level: Column) -> Column:
        starts = sequence(lit(1), length(level), lit(group_width))
        digests = transform(
            starts, lambda start: sha2(substring(level, start, group_width), 256)
        )
        return array_join(digests, "").cast("binary")

    def append_level(levels: Column, leaves_per_node: Column) -> Column:
        extended = array_append(
            levels, let(element_at(levels, -1), compute_parent_level)
        )
        return when(col("leaves") > leaves_per_node, extended).otherwise(levels)

    subtree_sizes = [
        layout.fanout ** (height + level) for level in range(layout.block_levels)
    ]
    return aggregate(lit(subtree_sizes), array("lowest"), append_level)


def _propagate_proofs(
    tiers: Sequence[DataFrame], root_proofs: DataFrame, layout: TreeLayout
) -> DataFrame:
    """Propagate each tree root's proof down the tiers and return leaf-tier blocks with proofs."""
    blocks = lookup(tiers[-1], root_proofs, ["tree"])
    for tier in reversed(tiers[:-1]):
        block_roots = tier.withColumnsRenamed({"block": "place", "levels": "below"})
        block_proofs = _with_proofs(block_roots, blocks, layout)
        blocks = block_proofs.withColumnsRenamed({"place": "block", "below": "levels"})
    return blocks


def _with_proofs(nodes: DataFrame, blocks: DataFrame, layout: TreeLayout) -> DataFrame:
    """Add each node's proof: the steps within its block, followed by the block's own proof."""

    def get_siblings(level: Column, height: Column) -> Column:
        subtree_sizes = lit(
            [layout.fanout**level for level in range(layout.block_levels)]
        )
        index = call_function(
            "div", col("place") % layout.block_nodes, subtree_sizes[height]
        )
        start = (index * DIGEST_WIDTH + 1).cast("int")
        left_width = (index % layout.fanout * DIGEST_WIDTH).cast("int")
        right_width = (layout.fanout - 1) * DIGEST_WIDTH - left_width
        return struct(
            substring(level, start - left_width, left_width)
            .cast("string")
            .alias("left"),
            substring(level, start + DIGEST_WIDTH, right_width)
            .cast("string")
            .alias("right"),
        )

    local_proof = transform(F.slice("levels", 1, size("levels") - 1), get_siblings)
    joined = lookup(nodes.select("*", _block(layout)), blocks, ["tree", "block"])
    return joined.withColumn("proof", concat(local_proof, "proof")).drop(
        "block", "levels"
    )


def _block(layout: TreeLayout) -> Column:
    return expr(f"place DIV {layout.block_nodes}").alias("block")


def _block_root() -> Column:
    return element_at("levels", -1).cast("string")
