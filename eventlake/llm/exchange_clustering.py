"""Word clustering with the exchange algorithm (Kneser and Ney, 1993).

Each word moves to the class that most increases the likelihood of a class bigram model. The moves
in an iteration are applied simultaneously, as in Uszkoreit and Brants (2008): executors aggregate
each word's neighbour counts by class, and only those fixed-size aggregates are collected to the
driver. Any number of additional words can then be reassigned once each on the executors.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventlake.llm import batches
from eventlake.llm.batches import Batches, Columns
from eventlake.session import get_shuffle_partitions

MAX_ITERATIONS = 12
MOVE_FRACTION = 0.6
WORDS_PER_BATCH = 32

# Stop iterating when the total gain of the best moves is at most this, in nats per token.
TOLERANCE = 2e-3

NEIGHBOUR_SCHEMA = "word int, side int, neighbours array<int>, counts array<long>"
FOLLOWERS, PREDECESSORS = 0, 1

# ``cells`` indexes a sparse count vector: follower classes, then predecessor classes, then one
# entry for the word following itself.
CONTEXT_SCHEMA = "word binary, cells array<int>, counts array<int>"


def fit_exchange_clustering(
    neighbours: DataFrame,
    vocab_size: int,
    classes: int,
    max_iterations: int = MAX_ITERATIONS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class of each word id below ``vocab_size``, and the class bigram counts.

    ``neighbours`` has one ``NEIGHBOUR_SCHEMA`` row for each word and side that has bigrams.
    Class 0 is reserved for word 0, which is never reassigned.
    """
    rng = np.random.default_rng(0)
    assigned = np.append(0, np.arange(vocab_size - 1) % (classes - 1) + 1)
    best_model, best_likelihood = None, -np.inf
    for iteration in range(max_iterations + 1):
        contexts, self_counts = _aggregate_contexts(neighbours, assigned, classes)
        bigrams = np.zeros((classes, classes))
        np.add.at(bigrams, assigned, contexts[FOLLOWERS])
        likelihood = _log_likelihood(bigrams)
        if likelihood > best_likelihood:
            best_model = (assigned, bigrams)
            best_likelihood = likelihood
        if iteration == max_iterations:
            break
        best_classes, gain = _find_best_moves(bigrams, assigned, contexts, self_counts)
        if gain <= TOLERANCE * bigrams.sum():
            break
        # Move a random subset of words; moving all at once would make neighbours oscillate.
        assigned = np.where(
            rng.random(vocab_size) < MOVE_FRACTION, best_classes, assigned
        )
    return best_model


def build_context_rows(
    words: pa.Array,
    tokens: np.ndarray,
    assigned: np.ndarray,
    word_mask: np.ndarray,
    classes: int,
) -> Columns:
    """Build a ``CONTEXT_SCHEMA`` row per word in ``word_mask``, treating ``tokens`` as circular."""
    pos = np.flatnonzero(word_mask[tokens])
    width = 2 * classes + 1
    ids = tokens[pos].astype(np.int64)
    next_ids = tokens[(pos + 1) % len(tokens)]
    prev_ids = tokens[pos - 1]
    offsets = ids * width
    self_cells = offsets[ids == next_ids] + 2 * classes
    cells = [
        offsets + assigned[next_ids],
        offsets + classes + assigned[prev_ids],
        self_cells,
    ]
    unique_cells, counts = np.unique(np.concatenate(cells), return_counts=True)
    unique_ids, lengths = np.unique(unique_cells // width, return_counts=True)
    values = (unique_cells % width).astype(np.int32), counts.astype(np.int32)
    return words.take(unique_ids), *[
        batches.to_list_array(flat, lengths) for flat in values
    ]


def find_additional_moves(
    contexts: DataFrame,
    get_classes: Callable[[pa.Array], np.ndarray],
    bigrams: np.ndarray,
    min_count: int,
) -> DataFrame:
    """Return each ``word`` that gains from reassignment, with its new ``word_class``.

    Only words with at least ``min_count`` occurrences are considered. ``contexts`` may hold any
    number of rows per word from ``build_context_rows``. Those rows and the class bigram counts in
    ``bigrams`` must be based on the assignments returned by ``get_classes``.
    """
    classes = len(bigrams)

    def reassign_words(rows: Batches) -> Iterator[Columns]:
        for words, sums in _sum_contexts_by_word(rows, 2 * classes + 1):
            is_frequent = sums[:, :classes].sum(axis=1) >= min_count
            words = words.filter(is_frequent)
            sums = sums[is_frequent]
            after = sums[:, :classes]
            before = sums[:, classes:-1]
            self_counts = sums[:, -1]
            current = get_classes(words)
            best_classes = current.copy()
            for start in range(0, len(words), WORDS_PER_BATCH):
                chunk = slice(start, start + WORDS_PER_BATCH)
                gains = compute_move_gains(
                    bigrams,
                    current[chunk],
                    after[chunk],
                    before[chunk],
                    self_counts[chunk],
                )
                best_classes[chunk] = gains[:, 1:].argmax(axis=1) + 1
            yield words.filter(best_classes != current), best_classes[
                best_classes != current
            ]

    partitioned = contexts.repartition(
        get_shuffle_partitions(contexts.sparkSession), "word"
    )
    schema = "word binary, word_class long"
    return batches.map_batches(
        partitioned.sortWithinPartitions("word"), reassign_words, schema
    )


def _sum_contexts_by_word(
    rows: Batches, width: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Sum context counts per word over sorted rows, carrying each batch's last word forward."""
    words = pa.array([], pa.binary())
    sums = np.zeros((0, width))
    for batch in rows:
        encoded = pa.concat_arrays([words, batch["word"]]).dictionary_encode()
        carryover = sums
        words = encoded.dictionary
        word_ids = encoded.indices.to_numpy()[len(carryover) :]
        cells, counts = (
            batch[name].flatten().to_numpy() for name in ("cells", "counts")
        )
        row = np.repeat(
            word_ids.astype(np.int64), batch["cells"].value_lengths().to_numpy()
        )
        sums = np.bincount(row * width + cells, counts, len(words) * width).reshape(
            -1, width
        )
        sums[: len(carryover)] += carryover
        if len(words) > 1:
            yield words[:-1], sums[:-1]
        words, sums = words[-1:], sums[-1:]
    if len(words):
        yield words, sums


def _find_best_moves(
    bigrams: np.ndarray,
    assigned: np.ndarray,
    contexts: np.ndarray,
    self_counts: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Return each word's best class with all other words held fixed, and the sum of the gains."""
    best_classes, total_gain = assigned.copy(), 0.0
    movable_ids = np.flatnonzero(contexts[:, 1:].any(axis=(0, 2))) + 1
    for start in range(0, len(movable_ids), WORDS_PER_BATCH):
        ids = movable_ids[start : start + WORDS_PER_BATCH]
        gains = compute_move_gains(
            bigrams, assigned[ids], *contexts[:, ids], self_counts[ids]
        )
        best_classes[ids] = gains[:, 1:].argmax(axis=1) + 1
        total_gain += (
            gains[:, 1:].max(axis=1) - gains[np.arange(len(ids)), assigned[ids]]
        ).sum()
    return best_classes, total_gain


def compute_move_gains(
    bigrams: np.ndarray,
    current: np.ndarray,
    after: np.ndarray,
    before: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Compute the log-likelihood gain of adding each word to each class.

    Gains are measured after removing the word from its ``current`` class. ``bigrams`` holds the
    class bigram counts. ``after`` and ``before`` count each word's followers and predecessors by
    class, and ``self_counts`` counts how often it follows itself.
    """
    word = np.arange(len(current))
    diagonal = np.arange(len(bigrams))
    after_total = after.sum(axis=1, keepdims=True)
    before_total = before.sum(axis=1, keepdims=True)
    after, before = after.copy(), before.copy()
    after[word, current] -= self_counts
    before[word, current] -= self_counts
    remaining = np.repeat(bigrams[None], len(current), axis=0)
    remaining[word, current, :] -= after
    remaining[word, :, current] -= before
    remaining[word, current, current] -= self_counts
    row_sums, col_sums = (
        np.tile(bigrams.sum(axis=axis), (len(current), 1)) for axis in (1, 0)
    )
    row_sums[word, current] -= after_total[:, 0]
    col_sums[word, current] -= before_total[:, 0]
    baseline = _n_log_n(remaining)
    same_class = remaining[:, diagonal, diagonal]
    row_gain = (_n_log_n(remaining + after[:, None, :]) - baseline).sum(axis=2)
    col_gain = (_n_log_n(remaining + before[:, :, None]) - baseline).sum(axis=1)
    diag_gain = _n_log_n(same_class + after + before + self_counts[:, None]) + _n_log_n(
        same_class
    )
    diag_gain -= _n_log_n(same_class + after) + _n_log_n(same_class + before)
    marginal_delta = _n_log_n(row_sums + after_total) - _n_log_n(row_sums)
    marginal_delta += _n_log_n(col_sums + before_total) - _n_log_n(col_sums)
    return row_gain + col_gain + diag_gain - marginal_delta


def _log_likelihood(bigrams: np.ndarray) -> float:
    """Return the class bigram model's log-likelihood, up to an assignment-independent constant."""
    marginals = (
        _n_log_n(bigrams.sum(axis=0)).sum() + _n_log_n(bigrams.sum(axis=1)).sum()
    )
    return float(_n_log_n(bigrams).sum() - marginals)


def _aggregate_contexts(
    neighbours: DataFrame, assigned: np.ndarray, classes: int
) -> tuple[np.ndarray, np.ndarray]:
    schema = "word int, side int, by_class array<double>, twice double"
    aggregated = batches.map_batches(
        neighbours, partial(_sum_by_class, assigned, classes), schema
    )
    table = aggregated.toArrow()
    contexts = np.zeros((2, len(assigned), classes))
    self_counts = np.zeros(len(assigned))
    if table.num_rows:
        word = table["word"].to_numpy()
        side = table["side"].to_numpy()
        contexts[side, word] = batches.to_matrix(table["by_class"].combine_chunks())
        self_counts[word] = table["twice"].to_numpy()
    return contexts, self_counts


def _sum_by_class(
    assigned: np.ndarray, classes: int, rows: Batches
) -> Iterator[Columns]:
    for batch in batches.slice_batches(rows):
        neighbours, counts = (
            batch[name].flatten().to_numpy() for name in ("neighbours", "counts")
        )
        size = batch.num_rows
        row = np.repeat(np.arange(size), batch["neighbours"].value_lengths().to_numpy())
        by_class = np.bincount(
            row * classes + assigned[neighbours], counts, size * classes
        )
        self_counts = np.bincount(
            row, counts * (neighbours == batch["word"].to_numpy()[row]), size
        )
        yield batch["word"], batch["side"], batches.to_list_array(
            by_class, [classes] * size
        ), self_counts


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
