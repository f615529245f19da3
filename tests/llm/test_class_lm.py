"""Tests for the class-based language model: reference counts and gain on held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from eventlake.llm import class_lm, plans
from eventlake.llm.exchange_clustering import compute_move_gains
from eventlake.session import settings
from tests.comparing import assert_same_rows, query, collect_rows
from tests.llm.builders import (
    assert_colliding_columns_preserved,
    make_corpus,
    with_colliding_columns,
)

WORD_CLASSES = [[f"{stem}{n}" for n in range(8)] for stem in ("the", "cat", "runs")]


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def sentences(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(class_words) for _ in range(count) for class_words in WORD_CLASSES
    )


def unigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in tokenize(text))
    denominator = counts.total() + len(counts) + 1
    counts_per_doc = [[counts[token] for token in tokenize(text)] for text in texts]
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((count + 1) / denominator) for count in freqs),
        )
        for freqs in counts_per_doc
    ]


def test_move_gains_match_log_likelihood_deltas():
    bigrams = np.random.default_rng(0).integers(0, 6, (9, 9)).astype(float)
    assignments = np.arange(9) % 4

    def log_likelihood(classes: np.ndarray) -> float:
        class_bigrams = np.eye(4)[classes].T @ bigrams @ np.eye(4)[classes]
        expected = np.outer(class_bigrams.sum(axis=1), class_bigrams.sum(axis=0))
        return (
            class_bigrams
            * np.log(np.where(class_bigrams > 0, class_bigrams / expected, 1))
        ).sum()

    one_hot = np.eye(4)[assignments]
    class_bigrams = one_hot.T @ bigrams @ one_hot
    gains = compute_move_gains(
        class_bigrams,
        assignments,
        bigrams @ one_hot,
        bigrams.T @ one_hot,
        bigrams.diagonal(),
    )
    for word, target_class in np.ndindex(gains.shape):
        new_assignments = np.where(np.arange(9) == word, target_class, assignments)
        delta = gains[word, target_class] - gains[word, assignments[word]]
        assert delta == pytest.approx(
            log_likelihood(new_assignments) - log_likelihood(assignments)
        )


def test_exchange_clustering_recovers_parts_of_speech(spark):
    model = class_lm.fit(
        make_corpus(spark, [(n, sentences(n, 30)) for n in range(40)]), classes=4
    )
    class_by_word = {
        bytes(row.word).decode(): row.word_class
        for row in model.word_classes().collect()
    }
    assert sorted(
        tuple({class_by_word[word] for word in words}) for words in WORD_CLASSES
    ) == [(1,), (2,), (3,)]
    fluent_text = sentences(99, 20)
    test_df = make_corpus(
        spark, enumerate([fluent_text, " ".join(reversed(fluent_text.split()))])
    )
    fluent_row, reversed_row = (
        class_lm.score(test_df, model).orderBy("doc_id").collect()
    )
    assert fluent_row.perplexity < 10 < 100 < reversed_row.perplexity


def test_scores_match_transitions_times_emissions_with_partial_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(class_lm, "BROADCAST_MOVED_BYTES", 0)
    texts = [sentences(n, 5) + f" rare{n}" for n in range(30)] + [None, "x" * 100]
    options = {"classes": 5, "own_units": 6, "pooled_units": 8, "smoothing": 0.5}
    documents = make_corpus(spark, enumerate(texts))
    model = class_lm.fit(documents, broadcast_words=12, min_count=2, **options)
    assert collect_rows(model.moved.select("is_broadcast").distinct()) == [
        (False,),
        (True,),
    ]
    vocabulary = {bytes(row.word): row for row in model.word_classes().collect()}
    transitions = 10**model.tables.log_transitions
    assert transitions.sum(axis=-1) == pytest.approx(1)
    class_totals = Counter()
    for row in vocabulary.values():
        class_totals[row.word_class] += row["count"] + 0.5
    expected = []
    for doc_id, text in enumerate(texts):
        history, log_prob = (0, 0), 0.0
        for row in map(vocabulary.get, tokenize(text)):
            emission = (row["count"] + 0.5) / (class_totals[row.word_class] + 0.5)
            log_prob += math.log10(transitions[*history, row.word_class] * emission)
            history = (history[1], row.word_class)
        expected.append((doc_id, log_prob))
    scored_df = class_lm.score(make_corpus(spark, enumerate(texts)), model)
    assert_same_rows(collect_rows(scored_df, "doc_id", "score"), expected)


def test_clusters_all_words_meeting_min_count_regardless_of_broadcast_limit(
    spark, monkeypatch
):
    # Words from all three classes share a suffix, and therefore a pooled unit. One stem is too long to broadcast.
    suffixed_words = [
        [f"{stem}{n}-ing" for n in range(6)] for stem in ("a", "b" * 70, "c")
    ]
    texts = [sentences(n, 30) for n in range(40)]
    for class_idx, words in enumerate(suffixed_words):
        for seed, word in enumerate([*words * 10, *[f"rare{class_idx}-ing"] * 9]):
            tokens = sentences(seed, 3).split()
            texts.append(
                " ".join([*tokens[: 3 + class_idx], word, *tokens[4 + class_idx :]])
            )
    results = []
    for limit in (25, 10_000):
        monkeypatch.setattr(class_lm, "BROADCAST_MOVED_BYTES", limit)
        options = {
            "classes": 4,
            "own_units": 25,
            "broadcast_words": limit,
            "min_count": 10,
        }
        with settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(limit // 5)}
        ):
            model = class_lm.fit(make_corpus(spark, enumerate(texts)), **options)
        results.append(
            {
                row.word.decode(): row.word_class
                for row in model.word_classes().collect()
            }
        )
    class_by_word = results[0]
    groups = [
        {class_by_word[word] for word in common + rarer}
        for common, rarer in zip(WORD_CLASSES, suffixed_words)
    ]
    assert (
        sorted(map(tuple, groups)) == [(1,), (2,), (3,)] and class_by_word == results[1]
    )
    assert len({class_by_word[f"rare{class_idx}-ing"] for class_idx in range(3)}) == 1


def test_scores_edge_case_rows(spark):
    train_texts = ["A b", "A b", None, " É\x0bé\u00a0b\t"]
    texts = [*train_texts, "", "unseen " * 300_000]
    model = class_lm.fit(
        with_colliding_columns(
            make_corpus(spark, [(None, text) for text in train_texts])
        )
    )
    scored_df = class_lm.score(
        with_colliding_columns(
            make_corpus(spark, [(1, text) for text in texts]), "score"
        ),
        model,
    )
    assert_colliding_columns_preserved(scored_df)
    assert_same_rows(
        collect_rows(scored_df, "n_tokens", "n_known", "base_score"),
        unigram_scores(train_texts, texts),
    )
    assert all(-math.inf < score < 0 for (score,) in collect_rows(scored_df, "score"))


def test_fit_and_score_handle_empty_input(spark):
    model = class_lm.fit(make_corpus(spark, []), classes=10)
    scored_df = class_lm.score(make_corpus(spark, [(1, "two words")]), model)
    assert_same_rows(
        collect_rows(scored_df, "n_tokens", "n_known", "base_score", "score"),
        [(3, 0, 0.0, -3.0)],
    )
    assert class_lm.score(make_corpus(spark, []), model).isEmpty()


def test_plan_matches_reference_counts_and_beats_unigrams_on_held_out_text(
    spark, data_root
):
    sample_dir = data_root / "sf0.01"
    doc_ids, texts = (
        query(sample_dir, "SELECT doc_id, text FROM documents").to_pydict().values()
    )
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in doc_ids]
    train_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    n_train_tokens = sum(len(tokenize(text)) for text in train_texts)
    expected = [
        (*key, n_train_tokens, *baseline)
        for *key, baseline in zip(doc_ids, held_out, unigram_scores(train_texts, texts))
    ]
    result_df = plans.language_model_scores(spark, str(sample_dir))
    columns = "doc_id", "held_out", "train_tokens", "n_tokens", "n_known", "base_score"
    assert_same_rows(collect_rows(result_df, *columns), expected)
    held_out_totals = np.array(
        collect_rows(result_df.filter("held_out"), "score", "base_score", "n_tokens")
    ).sum(axis=0)
    assert (held_out_totals[0] - held_out_totals[1]) / held_out_totals[2] > 0.2
