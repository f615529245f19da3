"""Detect near-duplicate documents using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, some segment
differs by at most one bit. Masking that bit makes the segments equal. Each fingerprint is therefore
indexed under 64 *signatures*, each a segment with one bit masked, and only fingerprints that share
a signature are compared. The segments are about twice as long as the k + 1 segments that exact
matching would require.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from eventlake.llm import batches
from eventlake.llm.batches import Batches, Columns
from eventlake.llm.components import UnionFind, with_component_ids
from eventlake.llm.frames import digest, stored, unpack_row
from eventlake.operators.joins import lookup
from eventlake.operators.ranking import top_n_per_key
from eventlake.session import get_shuffle_partitions

BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_ROWS = 4_096
SHINGLES_PER_BATCH = 65_535

# Salt the component lookup join to avoid skew from heavily duplicated texts.
NUM_SALTS = 256


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Only A-Z is lowercased. Text shorter than a shingle is treated as one shingle, and text with no
    words returns zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, start, None) for start in range(width)])
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``text_digest``, ``fingerprint``, ``component_id`` and ``label`` per row.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the
    smallest id in the connected component. Null and empty texts have fingerprint zero and are
    matched normally. Duplicate rows are preserved. Rows with null ids are matched too, but
    ``component_id`` is null only if every id in the component is null; ``label`` distinguishes
    components even then. Texts are never truncated, and empty input produces empty output.
    ``block_rows`` only affects how the work is partitioned.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}.")
    texts = documents.select("doc_id", digest("text").alias("text_digest"), "text")
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, text_digest binary, node long"
    hashed = stored(
        batches.map_batches(texts, partial(_fingerprint_batches, shingle_words), schema)
    )
    nodes = stored(hashed.groupBy("node").agg(F.min("doc_id").alias("first_id")))
    edges = find_near_duplicate_edges(nodes.select("node"), max_distance, block_rows)
    components = with_component_ids(nodes, edges).drop("first_id")
    salted = hashed.withColumn("salt", pmod(xxhash64("doc_id"), lit(NUM_SALTS)))
    salted_components = lookup(
        salted.select("node", "salt").distinct(), components, ["node"]
    )
    return lookup(salted, salted_components, ["node", "salt"]).select(
        "doc_id",
        "text_digest",
        col("node").alias("fingerprint"),
        "component_id",
        "label",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` component, choosing the smallest id."""
    grouped = near_duplicates(documents, shingle_words, max_distance)
    order = [asc_nulls_last("doc_id"), "text_digest"]
    representatives = top_n_per_key(grouped, ["label"], order, 1)
    row_key = struct("doc_id", digest("text").alias("text_digest"))
    packed = documents.select(struct("*").alias("row"), row_key.alias("key"))
    deduplicated = top_n_per_key(packed, ["key"], ["key"], 1)
    representative_keys = representatives.select(
        struct("doc_id", "text_digest").alias("key")
    )
    return unpack_row(
        deduplicated.join(stored(representative_keys), "key", "left_semi")
    )


def _fingerprint_batches(shingle_words: int, texts: Batches) -> Iterator[Columns]:
    for batch in batches.slice_batches(texts):
        hashes = [
            fingerprint(text, shingle_words)
            for text in batches.to_utf8_bytes(batch["text"])
        ]
        yield batch["doc_id"], batch["text_digest"], hashes


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Return enough edges ``(a, b)`` between distinct fingerprints to connect all near-duplicates.

    Skewed signatures are split into blocks, and each pair of blocks is a *tile* with its own task.
    """
    join_keys = ["blanked", "signature"]
    signatures = nodes.select("node", inline(_signatures("node", max_distance)))
    skewed_signatures = stored(_find_skewed_signatures(nodes, max_distance, block_rows))
    num_blocks = coalesce("blocks", lit(1))
    block = pmod(xxhash64("node"), num_blocks)
    other = col("other")
    tiled = (
        lookup(signatures, skewed_signatures, join_keys, "left")
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .select(
            "node",
            *join_keys,
            (least(block, other) * num_blocks + greatest(block, other)).alias("tile"),
        )
    )
    bucket = [*join_keys, "tile"]
    index = tiled.repartition(get_shuffle_partitions(nodes.sparkSession), *bucket)
    verify = partial(_join_equal_signatures, bucket, max_distance)
    return batches.map_batches(
        index.sortWithinPartitions(*bucket), verify, "a long, b long"
    )


def _split_bit_segments(max_distance: int) -> list[range]:
    count = max_distance // 2 + 1
    return [
        range(BITS * index // count, BITS * (index + 1) // count)
        for index in range(count)
    ]


def _bit_mask(bits: range | list[int]) -> int:
    return int(np.uint64(sum(1 << bit for bit in bits)).view(np.int64))


def _signatures(node: str, max_distance: int) -> Column:
    variants = [
        f"named_struct('blanked', {bit}, 'signature', {node} & {_bit_mask(segment) ^ _bit_mask([bit])}L)"
        for segment in _split_bit_segments(max_distance)
        for bit in segment
    ]
    return expr(f"array({', '.join(variants)})")


def _find_skewed_signatures(
    nodes: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Return the number of ``blocks`` for signatures that may exceed ``block_rows`` fingerprints.

    A signature covers only two values of its segment, so segment counts give an upper bound.
    """
    segments = [
        struct(
            array(*map(lit, segment)).alias("bits"),
            col("node").bitwiseAND(_bit_mask(segment)).alias("value"),
        )
        for segment in _split_bit_segments(max_distance)
    ]
    segment_counts = (
        nodes.select(inline(array(*segments))).groupBy("bits", "value").count()
    )
    return (
        segment_counts.filter(2 * col("count") > block_rows)
        .withColumn("blanked", explode("bits"))
        .groupBy("blanked", expr("value & ~shiftleft(1L, blanked)").alias("signature"))
        .agg(ceil(2 * F.max("count") / block_rows).cast("int").alias("blocks"))
    )


def _join_equal_signatures(
    bucket: list[str], max_distance: int, index: Batches
) -> Iterator[Columns]:
    """Self-join the sorted index by comparing each row with the subsequent rows in its bucket."""
    for batch in batches.align_batches_to_groups(index, bucket):
        yield _find_spanning_edges(
            batch, np.cumsum(batches.flag_group_starts(batch, bucket)), max_distance
        )


def _find_spanning_edges(
    batch: pa.RecordBatch, bucket_ids: np.ndarray, max_distance: int
) -> Columns:
    hashes = batch["node"].to_numpy().view(np.uint64)
    nodes, node_indices = np.unique(hashes, return_inverse=True)
    rows_after = (
        np.searchsorted(bucket_ids, bucket_ids, side="right")
        - np.arange(len(hashes))
        - 1
    )
    union_find = UnionFind(len(nodes))
    rows = np.arange(len(hashes))
    for offset in range(1, rows_after.max() + 1):
        rows = rows[rows_after[rows] >= offset]
        matches = rows[
            np.bitwise_count(hashes[rows] ^ hashes[rows + offset]) <= max_distance
        ]
        union_find.link(node_indices[matches], node_indices[matches + offset])
    roots = nodes[union_find.roots()]
    return nodes[roots != nodes].view(np.int64), roots[roots != nodes].view(np.int64)
