"""Merkle tree document fingerprints over paragraphs and sections, using only DataFrame functions.

Each leaf is the SHA-256 of a paragraph, each section hashes its leaves, and the root hashes the
sections, so equal roots imply equal texts. When roots differ, the diff descends only into the
sections, and then the paragraphs, that are missing from the other tree. Each paragraph also stores
a hash per sentence to locate edits more precisely.

Paragraphs are split on line feeds and sentences on full stops, without normalization. A section
ends at a blank paragraph or at a content-defined boundary (one paragraph in eight, selected by
digest). Texts without blank lines therefore still have sections, and an insertion affects only its
own section's boundaries.

The same traversal produces patches, so a new release only needs to ship the changed paragraphs.

All computation uses per-row expressions, and only the join between versions needs a shuffle. A text
of n sentences costs O(n log n): flat numeric arrays are sorted and indexed to avoid linear search.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    array_size,
    btrim,
    ceil,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    floor,
    get,
    isnotnull,
    length,
    lit,
    log2,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from eventlake.functions.expressions import let
from eventlake.llm.frames import unpack_row
from eventlake.operators.joins import lookup
from eventlake.operators.ranking import deduplicate_by_key, top_n_per_key

LEVELS = ("sections", "paragraphs", "sentences")

# A paragraph whose digest sorts below this ends its section.
SECTION_BOUNDARY_THRESHOLD = "2"


def with_fingerprints(documents: DataFrame) -> DataFrame:
    """Add the Merkle ``tree`` of each full ``text``, and its root hash as ``fingerprint``.

    Null text is treated as empty. Returns one row per input row, including duplicates.
    """
    packed = documents.select(
        struct("*").alias("row"), build_merkle_tree("text").alias("tree")
    )
    return unpack_row(
        packed.withColumn("fingerprint", col("tree.root")), "fingerprint", "tree"
    )


def with_edits(documents: DataFrame, previous: DataFrame) -> DataFrame:
    """Add the ``with_fingerprints`` columns, plus ``likeness`` and ``edits`` against ``previous``.

    ``previous`` needs only the ``doc_id`` and ``tree`` from an earlier run, not the texts. Both
    diff columns are null for a null or unmatched id. If an id has several previous trees, the one
    with the smallest root is used. Every row of ``documents`` is returned exactly once.
    """
    diffed = with_tree_diff(
        _join_previous_trees(documents, previous), "before", "tree", "change"
    )
    result = diffed.select(
        "row", col("tree.root").alias("fingerprint"), "tree", "change.*"
    )
    return unpack_row(result, "fingerprint", "tree", "likeness", "edits")


def create_patches(documents: DataFrame, previous: DataFrame) -> DataFrame:
    """Replace each ``text`` with a ``patch`` storing only paragraphs absent from its previous tree.

    See ``with_edits`` for ``previous``. A patch contains the ``base`` root it applies to, the
    expected ``root`` of the result, and ``pieces``. Each piece either copies a number of
    ``paragraphs`` from ``start`` in the base or inserts new ``text``. Whole sections are matched
    first, then the paragraphs of unmatched sections, so moved content is not stored again. Without
    a previous tree, the base is null and all text is new. A null text gives a null patch. Every row
    is returned exactly once, with its other columns preserved.
    """
    old = col("before")
    new = col("tree")
    sources = col("sources")

    def find_sources(section_index: Column, paragraph_index: Column) -> Column:
        def match_section(end: Column, i: Column) -> Column:
            indices = _index_range(_get_or_zero(new["sections"]["ends"], i - 1), end)
            hashes = new["paragraphs"]["hashes"]
            old_ends = old["sections"]["ends"]

            def resolve_sources(match: Column) -> Column:
                by_section = _index_range(
                    _get_or_zero(old_ends, match - 1), get(old_ends, match)
                )
                by_paragraph = transform(
                    indices, lambda j: _binary_search(paragraph_index, hashes[j])
                )
                return when(match.isNotNull(), by_section).otherwise(by_paragraph)

            return let(
                _binary_search(section_index, new["sections"]["hashes"][i]),
                resolve_sources,
            )

        return flatten(transform(new["sections"]["ends"], match_section))

    def build_pieces(lines: Column) -> Column:
        def build_piece(start: Column, end: Column) -> Column:
            text = when(sources[start].isNull(), _joined(lines, start, end)).alias(
                "text"
            )
            return struct(
                sources[start].alias("start"), (end - start).alias("paragraphs"), text
            )

        ends = _run_ends(sources, lambda i: ~sources[i + 1].eqNullSafe(sources[i] + 1))
        return _map_runs(ends, build_piece)

    hash_indexes = struct(
        *[_index(old[level]["hashes"]).alias(level) for level in LEVELS[:2]]
    )
    matches = let(
        hash_indexes, lambda index: find_sources(index["sections"], index["paragraphs"])
    )
    patch = struct(
        old["root"].alias("base"),
        new["root"].alias("root"),
        let(split("row.text", "\n"), build_pieces).alias("pieces"),
    )
    df = _join_previous_trees(documents, previous).withColumn("sources", matches)
    result = df.select("row", when(isnotnull("row.text"), patch).alias("patch"))
    return unpack_row(result, "patch").drop("text")


def apply_patches(patches: DataFrame, bases: DataFrame) -> DataFrame:
    """Replace each ``patch`` with the ``text`` reconstructed from its base text in ``bases``.

    Bases are deduplicated and joined by root hash, so their ids are ignored. ``verified`` is true
    if the reconstructed text matches the patch's root. If the base is missing or the patch was
    altered, it is false and the text is null. A null patch gives a verified null text. Every row is
    returned exactly once, with its other columns preserved.
    """
    old = coalesce("text", lit(""))
    unique_bases = deduplicate_by_key(
        bases.select(build_merkle_tree(old)["root"].alias("base"), old.alias("old")),
        ["base"],
    )
    packed = patches.select(struct("*").alias("row"), col("patch.base").alias("base"))
    patch = col("row.patch")
    patched_text = col("made")

    def rebuild_text(lines: Column) -> Column:
        def get_piece_text(piece: Column) -> Column:
            start, count = piece["start"], piece["paragraphs"]
            in_range = (start >= 0) & (count > 0) & (count <= F.size(lines) - start)
            return coalesce(
                piece["text"], when(in_range, _joined(lines, start, start + count))
            )

        return array_join(transform(patch["pieces"], get_piece_text), "\n")

    df = lookup(packed, unique_bases, ["base"], "left")
    df = df.withColumn("made", let(split("old", "\n"), rebuild_text))
    df = df.withColumn(
        "holds", build_merkle_tree(patched_text)["root"].eqNullSafe(patch["root"])
    )
    verified = (patch.isNull() | col("holds")).alias("verified")
    result = df.select("row", when(col("holds"), patched_text).alias("text"), verified)
    return unpack_row(result, "text", "verified").drop("patch")


def with_tree_diff(
    df: DataFrame, old_col: str, new_col: str, output_col: str
) -> DataFrame:
    """Diff two tree columns and add ``output_col``, a struct of ``likeness`` and ``edits``.

    Edits are the sentences present in only one tree. Each has ``is_new``, a zero-based ``start``
    offset in its own text and a length ``chars``, both in code points. Edits from the old text come
    first, and each side is in document order. For repeated content, each surplus occurrence counts.
    Content that only moved or changed separator alters the root but is not an edit. ``likeness`` is
    the unedited fraction of both texts, counting each sentence with its separator. Both fields are
    null if either tree is null.
    """
    # Nodes at each level are indexed consecutively across both trees, old tree first.
    indices, (old, new) = col(output_col), (col(old_col), col(new_col))
    num_sections = F.size(old["sections"]["ends"]) + F.size(new["sections"]["ends"])
    changed = old["root"] != new["root"]
    df = df.withColumn(
        output_col, _indices_up_to(when(changed, num_sections).when(~changed, 0))
    )
    # Use one projection per level: a single one would nest lambdas too deeply for the analyzer.
    for level in LEVELS:
        unmatched = _unmatched_indices(
            indices, old[level]["hashes"], new[level]["hashes"]
        )
        if level != LEVELS[-1]:
            unmatched = flatten(
                _map_node_ranges(unmatched, old[level], new[level], _index_range)
            )
        df = df.withColumn(output_col, unmatched)

    leaves = old["sentences"], new["sentences"]
    old_size, new_size = (element_at(leaf["ends"], -1) for leaf in leaves)

    def build_edit(start: Column, end: Column) -> Column:
        is_new = start >= old_size
        offset = when(is_new, start - old_size).otherwise(start).alias("start")
        return struct(is_new.alias("is_new"), offset, (end - start - 1).alias("chars"))

    edit_sizes = _map_node_ranges(indices, *leaves, lambda start, end: end - start)
    edited_chars = aggregate(edit_sizes, lit(0.0), lambda acc, size: acc + size)
    similarity = (1 - edited_chars / (old_size + new_size)).alias("likeness")
    edits = _map_node_ranges(indices, *leaves, build_edit).alias("edits")
    return df.withColumn(output_col, struct(similarity, edits))


def build_merkle_tree(text: Column | str) -> Column:
    """Build a Merkle tree struct with a hexadecimal ``root`` and a field for each of ``LEVELS``.

    Each level holds its nodes' 64-bit ``hashes`` and their ``ends``: exclusive end offsets into the
    next level or, for sentences, into the text.
    """

    def build_from_lines(lines: Column) -> Column:
        return let(
            transform(lines, lambda line: sha2(line, 256)),
            lambda leaves: build_tree(lines, leaves),
        )

    def build_tree(lines: Column, leaves: Column) -> Column:
        def is_section_end(i: Column) -> Column:
            return (leaves[i] < SECTION_BOUNDARY_THRESHOLD) | (
                btrim(lines[i], lit(" \t\r")) == ""
            )

        def hash_section(start: Column, end: Column) -> Column:
            return _parent_hash(
                transform(_index_range(start, end), lambda i: leaves[i])
            )

        def assemble(sections: Column, sentences: Column) -> Column:
            all_sentences = flatten(sentences)
            counts = transform(sentences, lambda paragraph: F.size(paragraph))
            lengths = transform(all_sentences, lambda sentence: length(sentence) + 1)
            return struct(
                _parent_hash(sections).alias("root"),
                _build_level(sections, section_ends).alias("sections"),
                _build_level(leaves, let(counts, _prefix_sums)).alias("paragraphs"),
                _build_level(all_sentences, let(lengths, _prefix_sums)).alias(
                    "sentences"
                ),
            )

        section_ends = _run_ends(leaves, is_section_end)
        sentences = transform(lines, lambda line: split(line, r"\."))
        sections = _map_runs(section_ends, hash_section)
        return let(
            sections,
            lambda hashes: let(sentences, lambda texts: assemble(hashes, texts)),
        )

    return let(split(coalesce(text, lit("")), "\n"), build_from_lines)


def _join_previous_trees(documents: DataFrame, previous: DataFrame) -> DataFrame:
    """Return each ``row`` with its current ``tree`` and its id's previous tree as ``before``."""
    trees = previous.filter(isnotnull("doc_id")).select(
        "doc_id", col("tree").alias("before")
    )
    trees = top_n_per_key(trees, ["doc_id"], ["before.root"], 1)
    packed = documents.select(struct("*").alias("row"), "doc_id")
    return lookup(packed, trees, ["doc_id"], "left").withColumn(
        "tree", build_merkle_tree("row.text")
    )


def _index(hashes: Column) -> Column:
    """Pair each ``hash`` with its position (``place``), sorted for ``_binary_search``."""
    entries = transform(
        hashes, lambda value, i: struct(value.alias("hash"), i.alias("place"))
    )
    return sort_array(entries)


def _binary_search(index: Column, target: Column) -> Column:
    """Return the last position of the ``target`` hash, or null if it is not in ``index``."""

    def advance(position: Column, power: Column) -> Column:
        candidate = position + F.pow(2, power).cast("int")
        return when(get(index, candidate)["hash"] <= target, candidate).otherwise(
            position
        )

    powers = sequence(floor(log2(array_size(index))).cast("int"), lit(0))
    last_entry = get(index, aggregate(powers, lit(0), advance))
    return let(last_entry, lambda entry: when(entry["hash"] == target, entry["place"]))


def _joined(lines: Column, start: Column, end: Column) -> Column:
    return array_join(transform(_index_range(start, end), lambda i: lines[i]), "\n")


def _parent_hash(digests: Column) -> Column:
    return sha2(array_join(digests, ""), 256)


def _build_level(nodes: Column, ends: Column) -> Column:
    hashes = transform(nodes, lambda node: xxhash64(node))
    return struct(hashes.alias("hashes"), ends.alias("ends"))


def _unmatched_indices(
    indices: Column, old_hashes: Column, new_hashes: Column
) -> Column:
    """Return the ``indices`` left after matching old and new nodes by hash, earliest first."""

    def match_with_mask(mask: Column) -> Column:
        # Pack each index into the low bits of its hash so that the sort runs on plain integers.
        def get_hash(key: Column) -> Column:
            return key.bitwiseOR(mask)

        def build_sorted_keys(hashes: Column) -> Column:
            return sort_array(
                transform(indices, lambda i: get_hash(hashes[i]) - mask + i)
            )

        def find_unmatched(keys: Column) -> Column:
            def get_index(i: Column) -> Column:
                return keys[i].bitwiseAND(mask).cast("int")

            def find_unmatched_in_run(start: Column, end: Column) -> Column:
                surplus = let(
                    transform(_index_range(start, end), get_index), get_surplus
                )
                return when(end - start == 1, array(get_index(start))).otherwise(
                    surplus
                )

            ends = _run_ends(keys, lambda i: get_hash(keys[i]) != get_hash(keys[i + 1]))
            return sort_array(flatten(_map_runs(ends, find_unmatched_in_run)))

        return let(
            let(concat(old_hashes, new_hashes), build_sorted_keys), find_unmatched
        )

    def get_surplus(run: Column) -> Column:
        def drop_matched(old_count: Column) -> Column:
            new_count = F.size(run) - old_count
            offset = when(old_count > new_count, new_count).otherwise(2 * old_count)
            return F.slice(run, offset + 1, F.abs(old_count - new_count))

        return let(
            F.size(F.filter(run, lambda i: i < F.size(old_hashes))), drop_matched
        )

    index_bits = ceil(log2(F.size(old_hashes) + F.size(new_hashes) + 1))
    return let(F.pow(2, index_bits).cast("bigint") - 1, match_with_mask)


def _map_node_ranges(
    indices: Column, old: Column, new: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(start, end)`` to the nodes at ``indices`` in the combined old and new level."""
    shifted_ends = transform(new["ends"], lambda end: end + element_at(old["ends"], -1))
    bounds = concat(array(lit(0)), old["ends"], shifted_ends)
    return let(
        bounds, lambda arr: transform(indices, lambda i: func(arr[i], arr[i + 1]))
    )


def _map_runs(ends: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func(start, end)`` to each run."""
    return let(
        ends,
        lambda arr: transform(arr, lambda end, i: func(_get_or_zero(arr, i - 1), end)),
    )


def _run_ends(items: Column, is_last: Callable[[Column], Column]) -> Column:
    """Return each run's exclusive end index. ``is_last`` is not evaluated for the final item."""
    ends = transform(items, lambda _, i: i + 1)
    return F.filter(
        ends, lambda end: when(end < F.size(items), is_last(end - 1)).otherwise(True)
    )


def _index_range(start: Column, end: Column) -> Column:
    return sequence(start, end - 1)


def _get_or_zero(numbers: Column, index: Column) -> Column:
    return coalesce(get(numbers, index), lit(0))


def _indices_up_to(count: Column) -> Column:
    return transform(array_repeat(lit(0), count), lambda _, i: i)


def _prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums by stride doubling, since appending to an array copies it."""
    powers = _indices_up_to(ceil(log2(F.size(numbers))).cast("int"))
    strides = transform(powers, lambda power: F.pow(2, power).cast("int"))

    def add_shifted(sums: Column, stride: Column) -> Column:
        return transform(sums, lambda value, i: value + _get_or_zero(sums, i - stride))

    return aggregate(strides, numbers, add_shifted)
