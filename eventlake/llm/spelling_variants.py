"""Group spelling variants using permuterm rotations.

A word with a terminator, ``colour$``, has a rotation ending in each of its letters, such as
``r$colou``. Dropping the last letter gives a *stem*, ``r$colo``. In the sorted list of rotations,
a stem's prefix range starts with the stem itself if it is a word's rotation (``color``, one letter
shorter), followed by the words that differ only in the dropped letter. A single scan of each range
therefore finds all words at edit distance one. A range has at most one row per letter of the
alphabet plus one, and each row emits only its neighbour count and top-ranked neighbour.
"""

import hashlib
import re
import string
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    nth_value,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from eventlake.llm import batches, frames
from eventlake.llm.batches import Batches, Columns
from eventlake.llm.frames import stored
from eventlake.operators import graphs
from eventlake.operators.joins import lookup
from eventlake.session import get_shuffle_partitions

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 6
MIN_COUNT = 5
MIN_RATIO = 5

TERMINATOR = "$"

# Rotations take space quadratic in word length, so longer stems end in a 128-bit digest instead.
MAX_PLAIN_STEM_LENGTH = 48

ROWS_PER_BATCH = 50_000

# A rotation either equals its stem or extends it by one letter. Deleting any letter from a run of
# identical letters gives the same word, so only the first in the run links to that word.
WHOLE, NEW_LETTER, REPEATED_LETTER = range(3)

StemEntry = tuple[str, int, int, int]

_WORD_PATTERN = re.compile(f"([{LETTERS}]+)")


def extract_words(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``LETTERS``.

    Only A-Z is lowercased. Texts are never truncated, and null or empty texts produce no rows.
    """
    tokens = regexp_extract_all(
        "text", lit(f"[{LETTERS}]{{{max(min_length, 1)},}}+"), 0
    )
    token = col("run")
    ascii_lowered = translate(token, string.ascii_uppercase, string.ascii_lowercase)
    word = when(octet_length(token) == F.length(token), lower(token)).otherwise(
        ascii_lowered
    )
    exploded = documents.select("doc_id", explode(tokens).alias("run"))
    return exploded.select("doc_id", word.alias("word"))


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    min_ratio: float = MIN_RATIO,
) -> DataFrame:
    """Return each ``word`` with its ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``occurrences`` has one row per occurrence of a ``word``; other columns and null words are
    ignored. A word is included if it has at least ``min_length`` code points and its count ``n`` is
    at least ``min_count``. Two words are neighbours if they differ by one code point insertion,
    deletion or substitution. A word's ``form`` is its most frequent neighbour (ties broken by code
    point order) if that neighbour is at least ``min_ratio`` times as frequent, and null otherwise.
    The ``root`` is the last word in the chain of forms. Word length is unlimited, and empty input
    produces empty output.
    """
    counts = occurrences.select("word", lit(1).alias("n"))
    return group_variants_from_counts(counts, min_length, min_count, min_ratio)


def word_counts(added: DataFrame, removed: DataFrame | None = None) -> DataFrame:
    """Return the net count ``n`` of each ``word``: ``added`` minus ``removed`` occurrences.

    These counts are all that ``group_variants_from_counts`` needs, so storing them per batch avoids
    rereading text when the corpus changes. Null words and zero counts are dropped.
    """
    deltas = added.select("word", lit(1).alias("n"))
    if removed is not None:
        deltas = deltas.union(removed.select("word", lit(-1)))
    counts = deltas.filter(isnotnull("word")).groupBy("word").agg(F.sum("n").alias("n"))
    return counts.filter(col("n") != 0)


def group_variants_from_counts(
    counts: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    min_ratio: float = MIN_RATIO,
) -> DataFrame:
    """Compute ``group_variants`` from (``word``, ``n``) rows, summing the counts for each word.

    A word can therefore reach ``min_count`` across multiple batches, or drop below it through
    negative counts. Null counts are ignored.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must exceed 1, or two words could be each other's form."
        )
    words = _build_vocabulary(counts, min_length, max(min_count, 1))
    forms = words.toDF("form", "form_n", "nearest")
    neighbours = lookup(_find_neighbours(words), forms, ["nearest"])
    is_variant = col("form_n") >= min_ratio * col("n")
    classified = stored(
        words.join(neighbours, "id", "left").select(
            "id",
            "word",
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            *[when(is_variant, col(name)).alias(name) for name in forms.columns],
        )
    )
    edges = (
        classified.filter(isnotnull("nearest"))
        .select("id", "nearest")
        .toDF("node", "parent")
    )
    root_ids = graphs.roots(edges).select("node", col("root").alias("id"))
    roots = lookup(root_ids, words, ["id"]).select("node", "word").toDF("id", "end")
    root = coalesce("end", "word").alias("root")
    return classified.join(roots, "id", "left").select(
        "word", "form", root, "n", "n_near", "form_n"
    )


def normalize_spelling(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each ``word`` from ``groups`` with its ``root`` in ``text`` and add ``n_respelled``.

    Tokenization matches ``extract_words``. A leading capital or all caps (A-Z only) carries over to
    the root, and the rest of the text is preserved regardless of length. Null and empty texts are
    unchanged, and every row is returned, including duplicates. A word listed more than once uses
    its first root in code point order. Filter ``groups`` first to preserve valid rare words.

    ``groups`` grows with the corpus, so each text is joined only to the variants it contains.
    """
    corrections = groups.filter(col("word") != col("root"))
    variants = stored(corrections.groupBy("word").agg(F.min("root").alias("root")))
    min_length = variants.agg(F.min(F.length("word"))).first()[0] or 1
    key = frames.digest("text")
    words = extract_words(
        documents.select(key.alias("doc_id"), "text"), min_length
    ).toDF("key", "word")
    used_variants = collect_set(struct("word", "root")).alias("used")
    text_variants = stored(
        lookup(words, variants, ["word"]).groupBy("key").agg(used_variants)
    )
    row = struct("*").withField("text", lit("")).alias("row")
    joined = lookup(
        documents.select(row, "text", key.alias("key")), text_variants, ["key"], "left"
    )
    schema = "text string, n_respelled long"
    normalized = batches.with_computed_columns(
        joined, ["text", "used"], schema, _normalize_batch
    )
    updated = normalized.withColumn("row", col("row").withField("text", col("text")))
    return frames.unpack_row(updated, "n_respelled")


def stems(word: str, word_id: int) -> Iterator[StemEntry]:
    """Yield (stem, edit position, role, word id) for each prefix range that contains the word."""
    doubled = word + TERMINATOR + word
    length = len(word)
    hasher = _LongWordStemHasher(word) if length >= MAX_PLAIN_STEM_LENGTH else None
    for start in range(length + 1):
        rotation = (
            doubled[start : start + length + 1]
            if not hasher
            else hasher.stem(start, start)
        )
        yield rotation, start, WHOLE, word_id
        if start:
            stem = rotation[:-1] if not hasher else hasher.stem(start, start - 1)
            is_repeated = start > 1 and word[start - 1] == word[start - 2]
            yield stem, start - 1, (
                REPEATED_LETTER if is_repeated else NEW_LETTER
            ), word_id


class _LongWordStemHasher:
    """Computes each stem of a long word in constant time from its prefix and suffix digests."""

    _BYTES = 16

    def __init__(self, word: str) -> None:
        self._ring = word + TERMINATOR + word
        self._length = len(word)
        self._heads, self._tails = self._running(word), self._running(reversed(word))

    def stem(self, start: int, prefix_length: int) -> str:
        """Return the stem for ``word[start:] + TERMINATOR + word[:prefix_length]``."""
        suffix_length = self._length - start
        if suffix_length + 1 + prefix_length <= MAX_PLAIN_STEM_LENGTH:
            return self._ring[start : start + suffix_length + 1 + prefix_length]
        affix_digests = self._at(self._tails, suffix_length) + self._at(
            self._heads, prefix_length
        )
        digest = hashlib.blake2b(affix_digests, digest_size=self._BYTES).hexdigest()
        return self._ring[start : start + MAX_PLAIN_STEM_LENGTH] + digest

    def _running(self, letters: Iterable[str]) -> bytearray:
        hasher = hashlib.blake2b(digest_size=self._BYTES)
        digests = bytearray(hasher.digest())
        for letter in letters:
            hasher.update(letter.encode())
            digests += hasher.digest()
        return digests

    def _at(self, digests: bytearray, num_letters: int) -> bytearray:
        return digests[num_letters * self._BYTES : (num_letters + 1) * self._BYTES]


def _build_vocabulary(counts: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """Return each ``word`` with its ``n`` and an ``id`` ordered by descending count, then word."""
    totals = (
        counts.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    frequent = stored(totals.filter(col("n") >= min_count))
    order = [desc("n"), "word"]
    num_partitions = get_shuffle_partitions(counts.sparkSession)
    sorted_words = frequent.repartitionByRange(
        num_partitions, *order
    ).sortWithinPartitions(*order)
    return stored(sorted_words.withColumn("id", monotonically_increasing_id()))


def _find_neighbours(words: DataFrame) -> DataFrame:
    """For each ``id`` with neighbours, return their count ``n_near`` and lowest id ``nearest``."""
    entries = batches.map_batches(
        words, _generate_stem_batches, "stem string, at int, role byte, id long"
    )
    role, word_id = col("role"), col("id")
    is_whole = role == WHOLE
    window = (
        Window.partitionBy("stem", "at")
        .orderBy(word_id)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    longer_id = when(~is_whole, word_id)
    best_id, second_id = (
        nth_value(longer_id, rank, True).over(window) for rank in (1, 2)
    )
    shorter_id = F.min(when(is_whole, word_id)).over(window)
    n_insertions = count_if(role == NEW_LETTER).over(window)
    n_substitutions = count(longer_id).over(window) - 1
    n_deletions = ((role == NEW_LETTER) & shorter_id.isNotNull()).cast("int")
    best_other_id = least(
        when(word_id == best_id, second_id).otherwise(best_id), shorter_id
    )
    neighbours = entries.select(
        word_id,
        when(is_whole, n_insertions)
        .otherwise(n_substitutions + n_deletions)
        .alias("n_near"),
        when(is_whole, best_id).otherwise(best_other_id).alias("nearest"),
    )
    aggregations = F.sum("n_near").alias("n_near"), F.min("nearest").alias("nearest")
    return neighbours.filter(col("n_near") > 0).groupBy(word_id).agg(*aggregations)


def _generate_stem_batches(words: Batches) -> Iterator[Columns]:
    for batch in words:
        spellings = batch["word"].to_pylist()
        ids = batch["id"].to_pylist()
        entries = chain.from_iterable(map(stems, spellings, ids))
        while chunk := list(islice(entries, ROWS_PER_BATCH)):
            yield list(zip(*chunk))


def _normalize_batch(texts: pa.Array, used: pa.Array) -> Columns:
    normalized = [
        (
            _normalize_text(text, {row["word"]: row["root"] for row in variants})
            if variants
            else (text, 0)
        )
        for text, variants in zip(texts.to_pylist(), used.to_pylist())
    ]
    return list(zip(*normalized))


def _normalize_text(text: str, roots: Mapping[str, str]) -> tuple[str, int]:
    parts, num_replaced = _WORD_PATTERN.split(text), 0
    for i in range(1, len(parts), 2):
        # Use bytes so that case checks and conversions apply only to ASCII letters.
        token = parts[i].encode()
        if (root := roots.get(token.lower().decode())) is not None:
            root_bytes = root.encode()
            num_upper = len(root_bytes) if token.isupper() else int(token[:1].isupper())
            parts[i] = (
                root_bytes[:num_upper].upper() + root_bytes[num_upper:]
            ).decode()
            num_replaced += 1
    return "".join(parts), num_replaced
