"""Remove every long word sequence that occurs more than once in a corpus.

The corpus is matched against itself. It is split into shards, each shard is indexed in a suffix
automaton, and text is streamed through the automaton to compute matching statistics; maximal
matches of at least ``min_words`` are removed. Streaming all text through every shard would be
quadratic, so text is routed only to the shard that can match it:

1. Every window of ``min_words`` has an *anchor*, its minimum n-gram hash (a minimizer). Identical
   windows share an anchor, so a window whose anchor occurs once is unique.
2. The remaining windows are extracted as *passages*, which are deduplicated and counted. An
   anchor's *home* is the text chunk where it first occurs, and serves as the shard key. Each
   shard's automaton is built by the task that processes it.
3. A *hot* anchor would skew its shard. The most frequent passages of hot anchors form a shard of
   bounded size whose automaton is broadcast, and all hot passages are matched against it. An
   unmatched window gets a new anchor from the n-grams that the automaton did not match. If that
   anchor also repeats, the window is counted individually, which Spark distributes evenly.

Anchors are used only for routing, so hash collisions affect run time but never the result.
"""

import hashlib
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    desc,
    explode,
    first,
    floor,
    inline,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from eventlake.llm import batches
from eventlake.llm.batches import Batches, Columns
from eventlake.llm.frames import attach, digest, stored
from eventlake.llm.suffix_automaton import SuffixAutomaton, maximal_spans
from eventlake.operators.joins import lookup
from eventlake.session import get_shuffle_partitions

MIN_WORDS = 35
HOT_ANCHOR_RUNS = 64
HOME_WORDS = 512
PASSAGE_WINDOWS = 2_048
SHARD_WORDS = 20_000

# Limits on passage count and size, which cap the broadcast shard at 2 MB of text.
BROADCAST_PASSAGES = 2_048
BROADCAST_PASSAGE_BYTES = 1_024

SPAN_SCHEMA = "passage binary, start int, end int"
RESULT_COLUMNS = "text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"


def remove_duplicate_substrings(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    hot_anchor_runs: int = HOT_ANCHOR_RUNS,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words that occurs more than once.

    All occurrences are removed, including repeats within a document, so duplicate texts or rows
    lose all their words unless they are shorter than ``min_words``. Remaining text keeps its
    whitespace, and null and empty texts are unchanged. Adds ``n_words`` (the input word count),
    ``n_removed`` and the ``removed`` spans as word offsets.

    No ID column is required. Every input row is returned, so empty input gives empty output. Long
    texts are not truncated. ``hot_anchor_runs`` affects only how the work is distributed.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive.")
    texts = documents.filter(col("text").isNotNull()).select(
        digest("text").alias("key"), "text"
    )
    routes = _route_anchor_runs(texts, min_words, hot_anchor_runs)
    occurrences = stored(_extract_passages(texts, routes, min_words))
    passages = stored(
        occurrences.groupBy("passage", "home").agg(
            first("words").alias("words"), count("*").alias("copies")
        )
    )
    is_hot = col("home").isNull()
    matches = _match_in_shards(passages.filter(~is_hot), min_words).union(
        _match_by_broadcast(passages.filter(is_hot), min_words)
    )
    spans = _map_spans_to_texts(occurrences, stored(matches))
    with_spans = attach(documents, digest("text"), stored(spans))
    return batches.with_computed_columns(
        with_spans, ["text", "removed"], RESULT_COLUMNS, _remove_spans_batch
    )


def _route_anchor_runs(
    texts: DataFrame, min_words: int, hot_anchor_runs: int
) -> DataFrame:
    """Return each text's window runs whose anchor repeats, with their ``home`` (null if hot)."""
    schema = (
        "key binary, runs array<struct<anchor:long,start:int,end:int,recurs:boolean>>"
    )
    runs = stored(
        batches.map_batches(texts, partial(_generate_anchor_batches, min_words), schema)
    )
    runs = runs.select("key", xxhash64("key").alias("owner"), inline("runs"))
    chunk_id = shiftleft(shiftright("owner", 16), 16) + floor(col("start") / HOME_WORDS)
    anchors = (
        runs.groupBy("anchor")
        .agg(count("*"), F.max("recurs"), F.min(chunk_id))
        .toDF("anchor", "runs", "recurs", "home")
        .filter((col("runs") > 1) | col("recurs"))
        .select(
            "anchor", when(col("runs") <= hot_anchor_runs, col("home")).alias("home")
        )
    )
    routed = lookup(
        runs.select("key", "anchor", "start", "end"), stored(anchors), ["anchor"]
    )
    route = struct("start", "end", "home")
    return stored(
        routed.groupBy("key").agg(sort_array(collect_set(route)).alias("routes"))
    )


def _generate_anchor_batches(min_words: int, texts: Batches) -> Iterator[Columns]:
    weights = _gram_weights(min_words)
    for batch in batches.slice_batches(texts):
        text_runs = [
            _find_anchor_runs(
                _hash_grams(text.split(), weights), min_words - len(weights) + 1
            )
            for text in batches.to_utf8_bytes(batch["text"])
        ]
        fields = [np.concatenate(field) for field in zip(*text_runs)]
        runs = pa.StructArray.from_arrays(fields, ["anchor", "start", "end", "recurs"])
        yield batch["key"], batches.to_list_array(
            runs, [len(anchors) for anchors, *_ in text_runs]
        )


def _gram_weights(min_words: int) -> np.ndarray:
    """Return a hash multiplier for each word of an n-gram, where n is a third of a window."""
    return np.random.default_rng(0).integers(
        0, 1 << 64, (min_words + 2) // 3, dtype=np.uint64
    )


def _hash_grams(words: list[bytes], weights: np.ndarray) -> np.ndarray:
    if len(words) < len(weights):
        return np.empty(0, np.int64)
    word_hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    return np.correlate(word_hashes, weights).view(np.int64)


def _find_anchor_runs(hashes: np.ndarray, grams_per_window: int) -> Columns:
    """Find ``[start, end)`` runs of windows sharing an anchor; flag those in which it repeats."""
    if len(hashes) < grams_per_window:
        return [
            np.empty(0, dtype) for dtype in (np.int64, np.int32, np.int32, np.bool_)
        ]
    minima, width = hashes, 1
    while width < grams_per_window:
        step = min(width, grams_per_window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    same_as_next = np.append(minima[1:] == minima[:-1], False)
    ends = np.flatnonzero(~same_as_next).astype(np.int32) + 1
    starts = np.append(np.int32(0), ends[:-1])
    repeats_in_run = same_as_next & (hashes[: len(minima)] == minima)
    return minima[starts], starts, ends, np.logical_or.reduceat(repeats_in_run, starts)


def _extract_passages(texts: DataFrame, routes: DataFrame, min_words: int) -> DataFrame:
    def extract_batches(routed_batches: Batches) -> Iterator[Columns]:
        for batch in batches.slice_batches(routed_batches):
            rows = []
            columns = batch["key"].to_pylist(), batches.to_utf8_bytes(batch["text"])
            for key, text, runs in zip(*columns, batch["routes"].to_pylist()):
                words = text.split()
                for start, end, shard_key in _merge_adjacent_runs(runs):
                    passage = b" ".join(words[start : end + min_words - 1])
                    passage_hash = hashlib.blake2b(passage, digest_size=16).digest()
                    rows.append((key, start, shard_key, passage_hash, passage))
            if rows:
                yield list(zip(*rows))

    schema = "key binary, offset int, home long, passage binary, words binary"
    return batches.map_batches(lookup(texts, routes, ["key"]), extract_batches, schema)


def _merge_adjacent_runs(runs: list[dict]) -> Iterator[tuple[int, int, int | None]]:
    """Merge adjacent runs with the same shard key, up to ``PASSAGE_WINDOWS`` windows each.

    Hot runs are not merged, so that duplicate text is split at the same boundaries.
    """
    merged: list[list] = []
    for run in runs:
        if (
            merged
            and run["home"] is not None
            and merged[-1][1:] == [run["start"], run["home"]]
        ):
            merged[-1][1] = run["end"]
        else:
            merged.append([run["start"], run["end"], run["home"]])
    for start, end, shard_key in merged:
        for passage_start in range(start, end, PASSAGE_WINDOWS):
            yield passage_start, min(end, passage_start + PASSAGE_WINDOWS), shard_key


def _match_in_shards(passages: DataFrame, min_words: int) -> DataFrame:
    def match_partition(sorted_batches: Batches) -> Iterator[Columns]:
        for shard in _build_shards(sorted_batches):
            automaton = SuffixAutomaton((words, copies) for _, words, copies in shard)
            spans = [
                (passage_hash, start, end)
                for passage_hash, words, _ in shard
                for start, end in maximal_spans(
                    automaton.matching_statistics(words), min_words
                )
            ]
            if spans:
                yield list(zip(*spans))

    partitioned = passages.repartition(
        get_shuffle_partitions(passages.sparkSession), "home"
    )
    return batches.map_batches(
        partitioned.sortWithinPartitions("home"), match_partition, SPAN_SCHEMA
    )


def _build_shards(
    sorted_batches: Batches,
) -> Iterator[list[tuple[bytes, list[bytes], int]]]:
    """Group passages sorted by ``home`` into shards of about ``SHARD_WORDS``; never split a key."""
    shard, word_count, previous_key = [], 0, None
    for batch in sorted_batches:
        columns = [
            batch[name].to_pylist() for name in ("home", "passage", "words", "copies")
        ]
        for shard_key, passage_hash, text, copies in zip(*columns):
            if shard_key != previous_key and word_count >= SHARD_WORDS:
                yield shard
                shard, word_count = [], 0
            words = text.split()
            shard.append((passage_hash, words, copies))
            word_count = word_count + len(words)
            previous_key = shard_key
    yield shard


def _match_by_broadcast(passages: DataFrame, min_words: int) -> DataFrame:
    most_frequent = (
        passages.filter(length("words") <= BROADCAST_PASSAGE_BYTES)
        .orderBy(desc("copies"), "passage")
        .limit(BROADCAST_PASSAGES)
    )
    texts, copies = (
        most_frequent.select("words", "copies").toArrow().to_pydict().values()
    )
    automaton = SuffixAutomaton(zip(map(bytes.split, texts), copies))
    match_partition = partial(
        _match_passage_batches,
        passages.sparkSession.sparkContext.broadcast(automaton),
        min_words,
    )
    schema = f"{SPAN_SCHEMA}, copies long, anchor long, words binary"
    partitioned = passages.repartition(
        get_shuffle_partitions(passages.sparkSession), "passage"
    )
    spans = stored(batches.map_batches(partitioned, match_partition, schema))
    is_matched = col("anchor").isNull()
    matched = spans.filter(is_matched).select("passage", "start", "end")
    return matched.union(_find_duplicate_windows(spans.filter(~is_matched), min_words))


def _match_passage_batches(
    automaton: Broadcast, min_words: int, passages: Batches
) -> Iterator[Columns]:
    """Yield each passage's matched spans, and its runs of unmatched windows with new anchors."""
    weights = _gram_weights(min_words)
    for batch in batches.slice_batches(passages):
        rows = []
        columns = [batch[name].to_pylist() for name in ("passage", "words", "copies")]
        for passage_hash, text, copies in zip(*columns):
            words = text.split()
            for start, end, anchor in _match_hot_passage(
                automaton.value, words, min_words, weights
            ):
                run_text = None if anchor is None else b" ".join(words[start:end])
                rows.append((passage_hash, start, end, copies, anchor, run_text))
        yield list(zip(*rows))


def _match_hot_passage(
    automaton: SuffixAutomaton, words: list[bytes], min_words: int, weights: np.ndarray
) -> Iterator[tuple[int, int, int | None]]:
    """Yield a passage's matched spans with no anchor and its unresolved spans with a new anchor."""
    match_lengths = np.fromiter(automaton.matching_statistics(words), np.int32)
    for start, end in maximal_spans(match_lengths.tolist(), min_words):
        yield start, end, None
    is_gram_matched = match_lengths[len(weights) - 1 :] >= len(weights)
    hashes = np.where(
        is_gram_matched, np.iinfo(np.int64).max, _hash_grams(words, weights)
    )
    runs = _find_anchor_runs(hashes, min_words - len(weights) + 1)
    for anchor, start, run_end, repeats_in_run in zip(
        *[field.tolist() for field in runs]
    ):
        end = run_end + min_words - 1
        if match_lengths[start + min_words - 1 : end].min() >= min_words:
            continue
        if not repeats_in_run:
            yield start, end, anchor
            continue
        # Match repeats within the run locally, then emit each distinct window once.
        run = words[start:end]
        self_matches = SuffixAutomaton([(run, 1)]).matching_statistics(run)
        yield from (
            (start + a, start + b, None)
            for a, b in maximal_spans(self_matches, min_words)
        )
        yield from (
            (start + a, start + b, anchor)
            for a, b in _find_first_occurrence_spans(run, min_words)
        )


def _find_first_occurrence_spans(
    words: list[bytes], min_words: int
) -> list[tuple[int, int]]:
    """Return the spans of consecutive windows that have not occurred earlier in ``words``."""
    first_offsets: dict[tuple[bytes, ...], int] = {}
    for start, window in enumerate(
        zip(*[words[offset:] for offset in range(min_words)])
    ):
        first_offsets.setdefault(window, start)
    starts = np.fromiter(first_offsets.values(), int)
    runs = np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1)
    return [(int(run[0]), int(run[-1]) + min_words) for run in runs]


def _find_duplicate_windows(runs: DataFrame, min_words: int) -> DataFrame:
    """Return the windows that occur more than once, checking only ``runs`` whose anchor repeats."""
    anchor_counts = runs.groupBy("anchor").sum("copies")
    repeated_anchors = stored(
        anchor_counts.filter(col("sum(copies)") > 1).select("anchor")
    )
    words = col("words")
    start = col("start") + col("offset")
    window = array_join(F.slice(words, col("offset") + 1, min_words), " ")
    windows = stored(
        lookup(runs, repeated_anchors, ["anchor"], "left_semi")
        .withColumn("words", split(words.cast("string"), " "))
        .withColumn("offset", explode(sequence(lit(0), size(words) - min_words)))
        .select(
            "passage",
            start.alias("start"),
            (start + min_words).alias("end"),
            digest(window).alias("window"),
            "copies",
        )
    )
    repeated_hashes = (
        windows.groupBy("window").sum("copies").filter(col("sum(copies)") > 1)
    )
    duplicates = lookup(
        windows, stored(repeated_hashes.select("window")), ["window"], "left_semi"
    )
    return duplicates.select("passage", "start", "end")


def _map_spans_to_texts(occurrences: DataFrame, matches: DataFrame) -> DataFrame:
    """Convert each distinct passage's matches to word offsets in every text where it occurs."""
    spans = matches.groupBy("passage").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    occurrence_spans = lookup(
        occurrences.select("key", "offset", "passage"), spans, ["passage"]
    )
    span = struct(
        *[(col("offset") + col(name)).alias(name) for name in ("start", "end")]
    )
    return (
        occurrence_spans.select("key", "offset", inline("spans"))
        .groupBy("key")
        .agg(sort_array(collect_set(span)).alias("removed"))
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> Columns:
    results = []
    for text, text_spans in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        removed = _merge_spans(text_spans or [])
        n_words = len((text or b"").split())
        n_removed = sum(end - start for start, end in removed)
        results.append(
            (
                _remove_spans(text, removed) if removed else text,
                n_words,
                n_removed,
                removed,
            )
        )
    cleaned_texts, *stats = zip(*results)
    return [pa.array(cleaned_texts, pa.binary()).view(pa.string()), *stats]


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], span["end"])
        else:
            merged.append((span["start"], span["end"]))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove the words in ``spans`` from ``text``, along with their trailing whitespace."""
    codes = np.frombuffer(b" " + text, np.uint8)
    is_space = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    boundaries = [0, *word_starts[np.ravel(spans)], len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
