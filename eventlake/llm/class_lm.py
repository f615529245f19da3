"""Document scoring with a class-based n-gram model (Brown et al., 1992).

    P(word | history) = P(class of word | classes of history) * P(word | its class)

Tokens are ASCII-lowercased words, plus one end token per text. Classes are learned by exchange
clustering. Words that meet a minimum count are assigned a class from their own contexts. Rarer
words have too little context, so they are pooled by suffix. These pools and the most frequent words
are the clustering *units*. Once the units are clustered, a final pass reassigns each pooled word
that meets the minimum count to its best class.

Counts are kept for every word. The word count and reassigned word tables grow with the corpus and
stay distributed: their most frequent rows are broadcast, and other tokens are looked up by join.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    struct,
)
from pyspark.sql.types import ArrayType

from eventlake.llm import batches, exchange_clustering
from eventlake.llm.batches import Batches, Columns
from eventlake.llm.exchange_clustering import (
    CONTEXT_SCHEMA,
    NEIGHBOUR_SCHEMA,
    fit_exchange_clustering,
)
from eventlake.llm.frames import attach, digest, stored
from eventlake.operators.joins import lookup
from eventlake.session import get_shuffle_partitions

CLASSES = 48
ORDER = 3
MIN_COUNT = 20
OWN_UNITS = 6_000
POOLED_UNITS = 2_000
ENDING_BYTES = 3
SMOOTHING = 1.0

# Limits on the broadcast word counts: maximum number of words and maximum bytes per word.
BROADCAST_WORDS = 250_000
BROADCAST_WORD_BYTES = 64

# Broadcast all reassigned words up to this total size; otherwise only those with broadcast counts.
BROADCAST_MOVED_BYTES = 16 << 20
BYTES_BESIDE_A_WORD = 16

MAX_TRANSITIONS = 1 << 24
TEXT_SLICE_BYTES = 16 << 20
PENDING_BIGRAMS = 4_000_000

# No word is empty, so the empty string can be the end token. It is unit 0 and class 0.
END = b""


@dataclass(frozen=True)
class Lexicon:
    """The most frequent ``words`` and their ``counts``, with the end token at index 0."""

    words: pa.Array
    counts: np.ndarray
    own_units: int
    pooled_units: int

    @property
    def units(self) -> int:
        """The total number of clustering units."""
        return self.own_units + self.pooled_units

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit id and count. The count is -1 for words not in the lexicon."""
        indices = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy()
        suffixes = pc.binary_slice(
            pc.binary_reverse(words), 0, ENDING_BYTES
        ).dictionary_encode()
        hashes = np.array(
            [zlib.crc32(suffix) for suffix in suffixes.dictionary.to_pylist()], int
        )
        pool_ids = (
            self.own_units + hashes[suffixes.indices.to_numpy()] % self.pooled_units
        )
        has_own_unit = (indices >= 0) & (indices < self.own_units)
        return np.where(has_own_unit, indices, pool_ids), np.where(
            indices >= 0, self.counts[indices], -1
        )


@dataclass(frozen=True)
class ClassAssignment:
    """Word-to-class mapping: ``unit_classes`` plus broadcast per-word overrides in ``moved``."""

    lexicon: Lexicon
    unit_classes: np.ndarray
    moved: pa.StructArray | None = None

    def classes_of(
        self, words: pa.Array, extra_overrides: pa.StructArray | None = None
    ) -> np.ndarray:
        """Return each word's class, applying any ``extra_overrides`` after the broadcast ones."""
        return self.by_units(words, self.lexicon.look_up(words)[0], extra_overrides)

    def by_units(
        self,
        words: pa.Array,
        unit_ids: np.ndarray,
        extra_overrides: pa.StructArray | None,
    ) -> np.ndarray:
        """Return the same result as ``classes_of``, using precomputed ``unit_ids``."""
        classes = self.unit_classes[unit_ids]
        for overrides in filter(None, (self.moved, extra_overrides)):
            indices = pc.index_in(words, value_set=overrides.field("word"))
            classes = pc.coalesce(
                overrides.field("word_class").take(indices), classes
            ).to_numpy()
        return classes


@dataclass(frozen=True)
class ScoringTables:
    """Model tables broadcast to scoring tasks. Their size is bounded regardless of corpus size."""

    lexicon: Lexicon
    assignment: ClassAssignment
    log_transitions: np.ndarray
    log_class_sizes: np.ndarray


@dataclass(frozen=True)
class ClassModel:
    """A fitted model: all ``word_counts``, reassigned words (``moved``) and scoring tables."""

    word_counts: DataFrame
    moved: DataFrame
    tokens: int
    distinct_tokens: int
    smoothing: float
    tables: ScoringTables

    def word_classes(self) -> DataFrame:
        """Return each training ``word`` with its ``count`` and ``word_class``."""
        return _with_classes(self.word_counts, self.tables.assignment, self.moved)


def fit(
    documents: DataFrame,
    classes: int = CLASSES,
    order: int = ORDER,
    own_units: int = OWN_UNITS,
    pooled_units: int = POOLED_UNITS,
    smoothing: float = SMOOTHING,
    broadcast_words: int = BROADCAST_WORDS,
    min_count: int = MIN_COUNT,
) -> ClassModel:
    """Fit a model on all tokens in ``text``: count words, cluster them, then count class n-grams.

    Class transitions use Witten-Bell interpolation between ``order`` and the lower orders.
    Emissions add ``smoothing`` to each word of a class and to one unknown word. Null texts are
    treated as empty, and rows are not deduplicated. Empty input produces a uniform model.

    Words with at least ``min_count`` occurrences are assigned individually: up to ``own_units`` in
    every clustering pass, and all the rest in a final pass. ``broadcast_words`` affects only how
    the work is distributed, not the result.
    """
    if classes < 2 or order < 1 or classes**order > MAX_TRANSITIONS:
        raise ValueError(
            f"Need two classes or more, and at most {MAX_TRANSITIONS} transitions."
        )
    texts = documents.select("text")
    partial_counts = batches.map_batches(texts, _count_words, "word binary, count long")
    word_counts = stored(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    size = max(own_units, broadcast_words)
    lexicon = _build_lexicon(word_counts, own_units, pooled_units, size, min_count)
    assignment, moved = _cluster_words(texts, lexicon, classes, min_count)
    words_by_class = _with_classes(word_counts, assignment, moved).groupBy("word_class")
    token_counts = np.zeros(classes, np.int64)
    distinct_counts = np.zeros(classes, np.int64)
    for word_class, total, size in words_by_class.agg(
        F.sum("count"), F.count("*")
    ).collect():
        token_counts[word_class], distinct_counts[word_class] = total, size
    ngram_counts = _count_class_ngrams(
        _with_reassigned_words(texts, moved, lexicon), assignment, classes, order
    )
    transitions = _smooth_witten_bell(ngram_counts)
    class_sizes = token_counts + smoothing * (distinct_counts + 1)
    tables = ScoringTables(
        lexicon, assignment, np.log10(transitions), np.log10(class_sizes)
    )
    return ClassModel(
        word_counts,
        moved,
        int(token_counts.sum()),
        int(distinct_counts.sum()),
        smoothing,
        tables,
    )


def score(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Add language model scores for each full ``text``.

    ``score`` is the log10 probability and ``perplexity`` the per-token perplexity. ``base_score``
    is the log10 probability under an add-one unigram baseline. ``n_tokens`` counts all tokens and
    ``n_known`` those seen in training. Null and empty texts are scored as a single end token.
    All input rows are preserved.
    """
    tables_broadcast = documents.sparkSession.sparkContext.broadcast(model.tables)
    join_key = digest(coalesce("text", lit("")))
    metrics_schema = "n_tokens long, n_known long, log_counts double, score double"
    schema = f"key binary, {metrics_schema}, other_words array<binary>"
    score_frequent = partial(_score_batches, tables_broadcast, model.smoothing)
    texts = _with_reassigned_words(
        documents.select("text"), model.moved, model.tables.lexicon
    )
    texts = texts.withColumn("key", join_key)
    partial_scores = stored(
        batches.map_batches(texts, score_frequent, schema).dropDuplicates(["key"])
    )
    non_broadcast_words = partial_scores.select(
        "key", explode("other_words").alias("word")
    )
    non_broadcast_counts = lookup(
        non_broadcast_words, model.word_counts, ["word"], "left"
    )
    count = coalesce("count", lit(0))
    contributions = partial_scores.drop("other_words").union(
        non_broadcast_counts.select(
            "key",
            lit(0),
            (count > 0).cast("bigint"),
            log10(count + 1),
            log10(count + model.smoothing),
        )
    )
    totals = contributions.groupBy("key").agg(
        *[F.sum(name).alias(name) for name in contributions.columns[1:]]
    )
    base_log_denominator = float(np.log10(model.tokens + model.distinct_tokens + 1))
    scores = totals.select(
        "key",
        "n_tokens",
        "n_known",
        (col("log_counts") - col("n_tokens") * base_log_denominator).alias(
            "base_score"
        ),
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )
    return attach(documents, join_key, stored(scores))


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the token dictionary, the dictionary-encoded tokens and the token count per text."""
    padded_texts = pc.binary_join_element_wise(
        pc.ascii_lower(texts.fill_null("")), "", " "
    )
    pieces = pc.ascii_split_whitespace(padded_texts)
    flat_pieces = pieces.flatten().cast(pa.binary())
    end_offsets = np.cumsum(pieces.value_lengths().to_numpy())
    # The appended space produces an empty last piece, which serves as the end token.
    is_token = pc.binary_length(flat_pieces).to_numpy() > 0
    is_token[end_offsets - 1] = True
    encoded = flat_pieces.dictionary_encode()
    lengths = np.diff(np.cumsum(is_token)[end_offsets - 1], prepend=0)
    return encoded.dictionary, encoded.indices.to_numpy()[is_token], lengths


def _count_words(texts: Batches) -> Iterator[Columns]:
    for batch in batches.slice_batches(texts, TEXT_SLICE_BYTES):
        words, tokens, _ = _tokenize(batch["text"])
        yield words, np.bincount(tokens, minlength=len(words))


def _build_lexicon(
    word_counts: DataFrame, own_units: int, pooled_units: int, size: int, min_count: int
) -> Lexicon:
    is_end = length("word") == 0
    short_words = word_counts.filter(~is_end & (length("word") <= BROADCAST_WORD_BYTES))
    # Prefilter with a histogram-based threshold so no task sorts many more than ``size`` words.
    frequent_words = short_words.filter(
        col("count") >= _estimate_count_at_rank(short_words, size)
    )
    table = frequent_words.orderBy(desc("count"), "word").limit(size).toArrow()
    end_token_count = word_counts.filter(is_end).agg(F.sum("count")).first()[0] or 0
    words = pa.concat_arrays([pa.array([END]), table["word"].combine_chunks()])
    counts = np.append(end_token_count, table["count"].to_numpy())
    num_eligible = 1 + int((counts[1:] >= min_count).sum())
    return Lexicon(words, counts, min(own_units, num_eligible), pooled_units)


def _estimate_count_at_rank(word_counts: DataFrame, rank: int) -> int:
    """Return the largest power-of-two count reached by at least ``rank`` words, or 1 if none is."""
    log2_bucket = floor(log2("count")).alias("octave")
    cumulative_words = 0
    for exponent, num_words in sorted(
        word_counts.groupBy(log2_bucket).count().collect(), reverse=True
    ):
        cumulative_words += num_words
        if cumulative_words >= rank:
            return 2**exponent
    return 1


def _cluster_words(
    texts: DataFrame, lexicon: Lexicon, classes: int, min_count: int
) -> tuple[ClassAssignment, DataFrame]:
    """Return the class assignment and all reassigned words, with an ``is_broadcast`` flag."""
    neighbours = stored(_count_unit_bigrams(texts, lexicon))
    unit_classes, class_bigram_counts = fit_exchange_clustering(
        neighbours, lexicon.units, classes
    )
    assignment = ClassAssignment(_trim_lexicon_to_units(lexicon), unit_classes)

    def count_contexts(text_batches: Batches) -> Iterator[Columns]:
        for batch in batches.slice_batches(text_batches, TEXT_SLICE_BYTES):
            words, tokens, _ = _tokenize(batch["text"])
            unit_ids, _ = assignment.lexicon.look_up(words)
            word_classes = unit_classes[unit_ids]
            is_pooled = unit_ids >= assignment.lexicon.own_units
            yield exchange_clustering.build_context_rows(
                words, tokens, word_classes, is_pooled, classes
            )

    contexts = batches.map_batches(texts, count_contexts, CONTEXT_SCHEMA)
    moved = stored(
        exchange_clustering.find_additional_moves(
            contexts, assignment.classes_of, class_bigram_counts, min_count
        )
    )
    moved = _flag_broadcast_words(moved, lexicon)
    overrides = moved.filter("is_broadcast").toArrow()
    columns = [column.combine_chunks() for column in overrides.columns]
    return (
        replace(
            assignment,
            moved=pa.StructArray.from_arrays(columns, overrides.column_names),
        ),
        moved,
    )


def _flag_broadcast_words(moved: DataFrame, lexicon: Lexicon) -> DataFrame:
    estimated_bytes = (
        moved.agg(F.sum(length("word") + BYTES_BESIDE_A_WORD)).first()[0] or 0
    )
    if estimated_bytes <= BROADCAST_MOVED_BYTES:
        return moved.withColumn("is_broadcast", lit(True))
    lexicon_broadcast = moved.sparkSession.sparkContext.broadcast(lexicon.words)

    def is_frequent(words: pa.Array) -> Columns:
        return [pc.is_in(words, value_set=lexicon_broadcast.value)]

    return stored(
        batches.with_computed_columns(
            moved, ["word"], "is_broadcast boolean", is_frequent
        )
    )


def _with_reassigned_words(
    texts: DataFrame, moved: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Add a ``moved`` column listing the non-broadcast reassigned words in each ``text``."""
    overrides = moved.filter(~col("is_broadcast")).drop("is_broadcast")
    if overrides.isEmpty():
        return texts.withColumn("moved", lit(None).cast(ArrayType(overrides.schema)))
    lexicon_broadcast = texts.sparkSession.sparkContext.broadcast(lexicon.words)

    def extract_non_broadcast_words(text_batches: Batches) -> Iterator[Columns]:
        for batch in batches.slice_batches(text_batches):
            words, tokens, lengths = _tokenize(batch["text"])
            row_word_ids = (
                np.repeat(np.arange(len(lengths)), lengths) * len(words) + tokens
            )
            not_in_lexicon = ~np.asarray(
                pc.is_in(words, value_set=lexicon_broadcast.value)
            )
            row_indices, word_indices = np.divmod(
                np.unique(row_word_ids[not_in_lexicon[tokens]]), len(words)
            )
            yield batch["key"].take(row_indices), words.take(word_indices)

    keyed_texts = texts.withColumn("key", digest("text"))
    non_broadcast_words = batches.map_batches(
        keyed_texts, extract_non_broadcast_words, "key binary, word binary"
    )
    overrides_agg = collect_set(struct(*overrides.columns)).alias("moved")
    overrides_by_text = stored(
        lookup(non_broadcast_words, overrides, ["word"])
        .groupBy("key")
        .agg(overrides_agg)
    )
    return lookup(keyed_texts, overrides_by_text, ["key"], "left").drop("key")


def _with_classes(
    word_counts: DataFrame, assignment: ClassAssignment, moved: DataFrame
) -> DataFrame:
    assignment_broadcast = word_counts.sparkSession.sparkContext.broadcast(
        replace(assignment, moved=None)
    )

    def classify(words: pa.Array) -> Columns:
        return [assignment_broadcast.value.classes_of(words)]

    classified_words = batches.with_computed_columns(
        word_counts, ["word"], "unit_class long", classify
    )
    word_class = coalesce("word_class", "unit_class").alias("word_class")
    return classified_words.join(moved, "word", "left").select(
        "word", "count", word_class
    )


def _trim_lexicon_to_units(lexicon: Lexicon) -> Lexicon:
    own_units = lexicon.own_units
    words = pa.array(lexicon.words[:own_units].to_pylist(), pa.binary())
    return Lexicon(words, lexicon.counts[:own_units], own_units, lexicon.pooled_units)


def _iter_unit_streams(lexicon: Lexicon, texts: Batches) -> Iterator[np.ndarray]:
    """Yield the concatenated unit ids of each batch of texts, each text terminated by unit 0."""
    for batch in batches.slice_batches(texts, TEXT_SLICE_BYTES):
        words, tokens, _ = _tokenize(batch["text"])
        yield lexicon.look_up(words)[0][tokens]


def _count_unit_bigrams(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count unit bigrams, returning one row per unit and side."""
    lexicon, num_units = _trim_lexicon_to_units(lexicon), lexicon.units

    def count_bigrams(text_batches: Batches) -> Iterator[Columns]:
        pending: list[np.ndarray] = []
        for unit_ids in _iter_unit_streams(lexicon, text_batches):
            pending.append(np.roll(unit_ids, 1) * num_units + unit_ids)
            if sum(map(len, pending)) >= PENDING_BIGRAMS:
                yield from _iter_neighbour_rows(np.concatenate(pending), num_units)
                pending = []
        if pending:
            yield from _iter_neighbour_rows(np.concatenate(pending), num_units)

    def merge_counts(count_batches: Batches) -> Iterator[Columns]:
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in count_batches:
            for key, neighbours, counts in _iter_neighbour_lists(batch):
                if key not in totals:
                    yield from _iter_merged_rows(totals)
                    totals = {key: np.zeros(num_units, np.int64)}
                totals[key][neighbours] += counts
        yield from _iter_merged_rows(totals)

    partial_counts = batches.map_batches(texts, count_bigrams, NEIGHBOUR_SCHEMA)
    repartitioned = partial_counts.repartition(
        get_shuffle_partitions(texts.sparkSession), "word", "side"
    )
    return batches.map_batches(
        repartitioned.sortWithinPartitions("word", "side"),
        merge_counts,
        NEIGHBOUR_SCHEMA,
    )


def _iter_neighbour_rows(bigrams: np.ndarray, num_units: int) -> Iterator[Columns]:
    distinct_bigrams, counts = np.unique(bigrams, return_counts=True)
    first, second = (
        part.astype(np.int32) for part in np.divmod(distinct_bigrams, num_units)
    )
    sort_order = np.argsort(second, kind="stable")
    sides = [
        (first, second, counts),
        (second[sort_order], first[sort_order], counts[sort_order]),
    ]
    for side, (unit_ids, neighbours, bigram_counts) in enumerate(sides):
        distinct_units, lengths = np.unique(unit_ids, return_counts=True)
        list_columns = [
            batches.to_list_array(values, lengths)
            for values in (neighbours, bigram_counts)
        ]
        yield distinct_units, [side] * len(distinct_units), *list_columns


def _iter_neighbour_lists(
    batch: pa.RecordBatch,
) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    offsets = np.cumsum(batch["neighbours"].value_lengths().to_numpy())[:-1]
    list_columns = [
        np.split(batch[name].flatten().to_numpy(), offsets)
        for name in ("neighbours", "counts")
    ]
    return zip(zip(batch["word"].to_pylist(), batch["side"].to_pylist()), *list_columns)


def _iter_merged_rows(totals: dict[tuple[int, int], np.ndarray]) -> Iterator[Columns]:
    for (unit_id, side), counts in totals.items():
        neighbours = np.flatnonzero(counts).astype(np.int32)
        yield [unit_id], [side], [neighbours], [counts[neighbours]]


def _encode_ngrams(class_ids: np.ndarray, classes: int, order: int) -> np.ndarray:
    """Encode each token's class and history as one integer, left-padding texts with end tokens."""
    ngram_ids, history = class_ids.copy(), class_ids
    for lag in range(1, order):
        lagged_ids = np.roll(class_ids, lag)
        history = lagged_ids if lag == 1 else np.where(history == 0, 0, lagged_ids)
        ngram_ids += history * classes**lag
    return ngram_ids


def _count_class_ngrams(
    texts: DataFrame, assignment: ClassAssignment, classes: int, order: int
) -> np.ndarray:
    assignment_broadcast = texts.sparkSession.sparkContext.broadcast(assignment)

    def count_ngrams(text_batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(classes**order, np.int64)
        for batch in batches.slice_batches(text_batches, TEXT_SLICE_BYTES):
            words, tokens, _ = _tokenize(batch["text"])
            word_classes = assignment_broadcast.value.classes_of(
                words, batch["moved"].flatten()
            )
            ngram_ids = _encode_ngrams(word_classes[tokens], classes, order)
            counts += np.bincount(ngram_ids, minlength=len(counts))
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = batches.map_batches(texts, count_ngrams, "cell long, count long")
    table = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(classes**order)
    counts[table["cell"].to_numpy()] = table["count"].to_numpy()
    return counts.reshape([classes] * order)


def _smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return probabilities along the last axis; histories with more successors back off more."""
    backoff_probs = (
        _smooth_witten_bell(counts.sum(axis=0)) if counts.ndim > 1 else 1 / len(counts)
    )
    num_successors = np.maximum(1, np.count_nonzero(counts, axis=-1, keepdims=True))
    return (counts + num_successors * backoff_probs) / (
        counts.sum(axis=-1, keepdims=True) + num_successors
    )


def _score_batches(
    shared: Broadcast, smoothing: float, texts: Batches
) -> Iterator[Columns]:
    """Yield partial scores per text, plus the non-broadcast words whose counts require a join."""
    tables: ScoringTables = shared.value
    transitions = tables.log_transitions
    for batch in batches.slice_batches(texts, TEXT_SLICE_BYTES):
        words, tokens, lengths = _tokenize(batch["text"])
        unit_ids, counts = tables.lexicon.look_up(words)
        word_classes = tables.assignment.by_units(
            words, unit_ids, batch["moved"].flatten()
        )
        known_counts = np.maximum(counts, 0)
        not_in_lexicon = counts < 0
        emissions = np.where(not_in_lexicon, 0, np.log10(known_counts + smoothing))
        emissions -= tables.log_class_sizes[word_classes]
        ngram_ids = _encode_ngrams(
            word_classes[tokens], len(transitions), transitions.ndim
        )
        sum_per_text = partial(np.add.reduceat, indices=np.cumsum(lengths) - lengths)
        non_broadcast_words = words.take(tokens[not_in_lexicon[tokens]])
        yield (
            batch["key"],
            lengths,
            sum_per_text((known_counts > 0)[tokens], dtype=np.int64),
            sum_per_text(np.log10(known_counts + 1)[tokens]),
            sum_per_text(emissions[tokens] + transitions.take(ngram_ids)),
            batches.to_list_array(
                non_broadcast_words,
                sum_per_text(not_in_lexicon[tokens], dtype=np.int64),
            ),
        )
