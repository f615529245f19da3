"""Tests for spelling variant grouping against a brute-force pairwise reference."""

import random
from collections import defaultdict
from collections.abc import Mapping

import pytest
from pyspark.sql.functions import array_repeat, explode

from eventlake.llm import spelling_variants
from eventlake.llm.spelling_variants import (
    MAX_PLAIN_STEM_LENGTH,
    group_variants,
    extract_words,
)
from tests.comparing import in_order, collect_rows
from tests.llm.builders import (
    assert_colliding_columns_preserved,
    make_corpus,
    make_df,
    with_colliding_columns,
)


def are_within_one_edit(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if first == second or len(longer) - len(shorter) > 1:
        return False
    prefix_len = next(
        (i for i, char in enumerate(shorter) if char != longer[i]), len(shorter)
    )
    return (
        shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def expected_groups(counts: Mapping[str, int], ratio: int = 5) -> list[tuple]:
    # A single edit leaves either the prefix or the suffix unchanged, so use them as blocking keys.
    affix_len = min(map(len, counts)) // 2
    words_by_affix = defaultdict(set)
    affixes_by_word = {
        word: (word[:affix_len], word[len(word) - affix_len :]) for word in counts
    }
    for word, affixes in affixes_by_word.items():
        for affix in affixes:
            words_by_affix[affix].add(word)
    neighbors = {
        word: [
            other
            for other in words_by_affix[prefix] | words_by_affix[suffix]
            if are_within_one_edit(word, other)
        ]
        for word, (prefix, suffix) in affixes_by_word.items()
    }
    parents = {}
    for word, candidates in neighbors.items():
        best = min(candidates, key=lambda other: (-counts[other], other), default=None)
        parents[word] = best if best and counts[best] >= ratio * counts[word] else None

    def find_root(word: str) -> str:
        return find_root(parents[word]) if parents[word] else word

    return in_order(
        (
            word,
            parents[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents[word]),
        )
        for word, n in counts.items()
    )


def make_word_occurrences(spark, counts: Mapping[str | None, int]):
    counts_df = make_df(spark, counts.items(), "word string, n int")
    return counts_df.select(explode(array_repeat("word", "n")).alias("word"))


def test_dense_vocabulary_groups_match_brute_force(spark):
    rng = random.Random(0)
    words = {
        "".join(rng.choices("aaaabbbbé$", k=rng.randint(1, 6))) for _ in range(1_500)
    }
    counts = {word: rng.choice([1, 1, 2, 2, 4, 8, 16, 32]) for word in sorted(words)}
    expected = expected_groups(counts, ratio=2)
    assert any(parent not in (None, root) for _, parent, root, *_ in expected)
    assert (
        collect_rows(group_variants(make_word_occurrences(spark, counts), 1, 1, 2))
        == expected
    )


def test_groups_words_near_and_far_above_max_plain_stem_length(spark):
    rng, counts = random.Random(1), {}
    for length in (
        *range(MAX_PLAIN_STEM_LENGTH - 2, MAX_PLAIN_STEM_LENGTH + 3),
        30_000,
    ):
        word = "".join(rng.choices("aé", k=length))
        counts |= {
            word: 25,
            word[1:]: 5,
            word[:-1] + "z": 5,
            word[:9] + "z" + word[9:]: 5,
        }
        counts[word[:3] + "yy" + word[5:]] = 5
    assert collect_rows(
        group_variants(make_word_occurrences(spark, counts))
    ) == expected_groups(counts)
    assert max(len(stem) for stem, *_ in spelling_variants.stems("a" * 30_000, 0)) < 100


def test_excludes_rare_and_short_words_and_breaks_ties_lexicographically(spark):
    eligible_counts = {"colour": 25, "colous": 25, "colours": 5, "coloux": 6}
    counts = eligible_counts | {"color": 500, "colouz": 4, "": 9, None: 9}
    actual = collect_rows(
        group_variants(
            with_colliding_columns(
                make_word_occurrences(spark, counts), "id", "n", "form"
            )
        )
    )
    assert actual == expected_groups(eligible_counts)
    assert ("colours", "colour", "colour", 5, 2, 25) in actual


def test_extracts_latin_letter_sequences_and_lowercases_only_ascii(spark):
    rows = [(1, "ÉCOLES, Straße9LONGER short naïveΩtail"), (2, None), (3, "")]
    rows += [(None, "x" * 7)] * 2
    actual = collect_rows(
        extract_words(
            with_colliding_columns(
                make_corpus(spark, [*rows, (4, "y" * 2_000_000)]), "run"
            )
        )
    )
    expected = [
        (1, "Écoles"),
        (1, "straße"),
        (1, "longer"),
        *rows[3:],
        (4, "y" * 2_000_000),
    ]
    assert actual == in_order(expected)


def test_empty_input_returns_empty_and_min_ratio_of_one_raises(spark):
    empty_df = extract_words(make_corpus(spark, []))
    assert group_variants(empty_df).isEmpty()
    with pytest.raises(ValueError, match="min_ratio"):
        group_variants(empty_df, min_ratio=1)


def test_normalize_spelling_replaces_variants_and_preserves_case_and_other_text(spark):
    # Synthetic typos: "colouur" is one edit from "colour"; "colouuur" reaches it only via "colouur".
    common_text = "colour " * 200 + "colouur " * 30
    typo_text = "Colouuur,COLOUUUR\t9colouuur colouuurs\n"
    rows = [
        (1, common_text),
        (2, typo_text),
        (2, typo_text),
        (None, "clean text"),
        (3, None),
        (4, ""),
    ]
    documents = with_colliding_columns(
        make_corpus(spark, rows), "word", "root", "used", "n_respelled"
    )
    normalized_df = spelling_variants.normalize_spelling(
        documents, group_variants(extract_words(documents))
    )
    assert_colliding_columns_preserved(normalized_df)
    corrected_rows = [
        (1, "colour " * 230, 30),
        *[(2, "Colour,COLOUR\t9colour colouuurs\n", 3)] * 2,
    ]
    expected = corrected_rows + [(*row, 0) for row in rows[3:]]
    assert collect_rows(normalized_df, "doc_id", "text", "n_respelled") == in_order(
        expected
    )


def test_normalize_spelling_handles_long_texts_edge_case_groups_and_empty_input(spark):
    group_rows = [
        ("écolee", "écoles"),
        ("écolee", "école"),
        ("teh", "the"),
        (None, "x"),
        ("and", None),
    ]
    groups_df = make_df(spark, group_rows, "word string, root string")
    documents = make_corpus(spark, [(1, "teh écolee and Écolee " * 100_000)])
    normalized_df = spelling_variants.normalize_spelling(documents, groups_df)
    assert collect_rows(normalized_df) == [
        (1, "the école and Écolee " * 100_000, 200_000)
    ]
    assert collect_rows(
        spelling_variants.normalize_spelling(documents, groups_df.limit(0)),
        "n_respelled",
    ) == [(0,)]
    assert spelling_variants.normalize_spelling(documents.limit(0), groups_df).isEmpty()


def test_incremental_counts_give_same_groups_as_full_corpus(spark):
    initial_counts = {"colour": 30, "colours": 3, "coloor": 9, "colouring": 2, None: 4}
    added = {"colours": 3, "colour": 1, "colouring": 2}
    removed = {"coloor": 5, "colour": 1}
    delta_df = spelling_variants.word_counts(
        make_word_occurrences(spark, added), make_word_occurrences(spark, removed)
    )
    assert collect_rows(delta_df) == [("coloor", -5), ("colouring", 2), ("colours", 3)]
    counts_df = spelling_variants.word_counts(
        make_word_occurrences(spark, initial_counts)
    ).union(delta_df)
    counts_df = with_colliding_columns(
        counts_df.union(make_df(spark, [("colours", None)], "word string, n long"))
    )
    expected = expected_groups({"colour": 30, "colours": 6})
    assert (
        collect_rows(spelling_variants.group_variants_from_counts(counts_df))
        == expected
    )
