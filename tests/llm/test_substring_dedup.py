"""Tests for substring deduplication against a brute-force n-gram count."""

import random
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from eventlake.llm import plans, substring_dedup
from eventlake.llm.substring_dedup import remove_duplicate_substrings
from eventlake.llm.suffix_automaton import SuffixAutomaton
from tests.comparing import in_order, query, collect_rows
from tests.llm.builders import (
    assert_colliding_columns_preserved,
    make_corpus,
    random_words,
    with_colliding_columns,
    split_words,
)


def brute_force_deduplicate(
    texts: list[str | None], ngram_size: int
) -> list[list[str]]:
    documents = [split_words(text) for text in texts]
    ngrams_by_doc = [
        list(zip(*[words[i:] for i in range(ngram_size)])) for words in documents
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    deduplicated = []
    for words, ngrams in zip(documents, ngrams_by_doc):
        duplicate_starts = [
            start for start, ngram in enumerate(ngrams) if counts[ngram] > 1
        ]
        duplicate_indices = {
            start + offset for start in duplicate_starts for offset in range(ngram_size)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_indices]
        )
    return deduplicated


def assert_matches_brute_force(spark, texts, ngram_size, **options):
    result = remove_duplicate_substrings(
        make_corpus(spark, enumerate(texts)), ngram_size, **options
    ).orderBy("doc_id")
    expected = [
        (
            retained_words,
            len(split_words(text)),
            len(split_words(text)) - len(retained_words),
        )
        for text, retained_words in zip(
            texts, brute_force_deduplicate(texts, ngram_size)
        )
    ]
    assert [
        (split_words(row.text), row.n_words, row.n_removed) for row in result.collect()
    ] == expected


@given(
    st.lists(st.tuples(st.text("ab", max_size=12), st.integers(1, 2)), max_size=4),
    st.text("abc", max_size=12),
)
def test_matching_statistics_return_longest_duplicated_suffix_lengths(
    passages, query_text
):
    def count_occurrences(substring: str) -> int:
        return sum(
            copies * text.startswith(substring, i)
            for text, copies in passages
            for i in range(len(text))
        )

    expected = [
        max(
            [
                end - start
                for start in range(end)
                if count_occurrences(query_text[start:end]) > 1
            ],
            default=0,
        )
        for end in range(1, len(query_text) + 1)
    ]
    assert list(SuffixAutomaton(passages).matching_statistics(query_text)) == expected


@pytest.mark.parametrize("hot_anchor_runs", [1, 4, 1_000])
def test_results_are_independent_of_hot_anchor_threshold(spark, hot_anchor_runs):
    rng = random.Random(1)
    shared_words = random_words(0, 14)
    texts = [
        " ".join(random_words(seed, rng.randrange(60), vocabulary=4))
        for seed in range(60)
    ]
    texts += [
        " ".join(
            random_words(seed, 9) + shared_words[seed % 5 :] + random_words(-seed, 9)
        )
        for seed in range(1, 30)
    ]
    texts += [" ".join(["x", "y", "z"] * 3_000), "la " * 8, "lo " * 7]
    assert_matches_brute_force(spark, texts, 7, hot_anchor_runs=hot_anchor_runs)


def test_finds_hot_passages_beyond_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BROADCAST_PASSAGES", 2)
    texts = [
        " ".join(random_words(seed, 5) + random_words(seed % 7 + 100, 20))
        for seed in range(40)
    ]
    assert_matches_brute_force(spark, texts, 10, hot_anchor_runs=2)


def test_deduplicates_periodic_passages_too_long_to_broadcast(spark):
    periodic_passages = [["is", "so"] * (300 + seed) for seed in range(6)] + [
        ["is", "so"] * 5,
        ["so", "is"] * 4,
    ]
    texts = [
        " ".join(random_words(seed, 12) + passage + random_words(-seed, 12))
        for seed, passage in enumerate(periodic_passages, 1)
    ]
    assert_matches_brute_force(spark, texts, 10, hot_anchor_runs=2)


def test_removes_only_duplicate_span_from_long_document(spark):
    words = random_words(1, 150_000)
    texts = [" ".join(words), " ".join(words[90_000:90_035]), " ".join(words[500:534])]
    assert_matches_brute_force(spark, texts, 35)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "Keep\tthis\n a b\x0bc  and\u00a0that \n"),
        (3, "a b c"),
        (4, "p q r s"),
        (4, "p q r s"),
        (5, "too short"),
        (5, "too short"),
    ]
    result = remove_duplicate_substrings(
        with_colliding_columns(make_corpus(spark, rows), "removed", "N_WORDS"), 3
    )
    assert_colliding_columns_preserved(result)
    assert collect_rows(result, "doc_id", "text", "n_words", "removed") == in_order(
        [
            (1, None, 0, []),
            (2, "", 0, []),
            (None, "Keep\tthis\n and\u00a0that \n", 6, [{"start": 2, "end": 5}]),
            (3, "", 3, [{"start": 0, "end": 3}]),
            *[(4, "", 4, [{"start": 0, "end": 4}])] * 2,
            *[(5, "too short", 2, [])] * 2,
        ]
    )


def test_empty_corpus_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_corpus(spark, [])).isEmpty()


def test_repeated_substrings_plan_matches_brute_force_hashes(spark, data_root):
    sample_dir = data_root / "sf0.01"
    ids, texts = (
        query(sample_dir, "SELECT doc_id, text FROM documents").to_pydict().values()
    )
    expected = [
        (
            doc_id,
            len(split_words(text)) - len(retained_words),
            sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, text, retained_words in zip(
            ids, texts, brute_force_deduplicate(texts, 35)
        )
    ]
    result = plans.repeated_substrings(spark, str(sample_dir))
    assert collect_rows(result, "doc_id", "n_removed", "kept_sha256") == in_order(
        expected
    )
