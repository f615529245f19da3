"""Tests for the additive model on known functions and the quality classifier on held-out documents."""

import numpy as np
from pyspark.sql.functions import avg, col, xxhash64

from eventlake.llm import plans, quality
from eventlake.llm.additive_model import fit_additive_model
from tests.comparing import in_order, collect_rows
from tests.llm.builders import (
    assert_colliding_columns_preserved,
    make_corpus,
    make_df,
    random_words,
    with_colliding_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (6_000, 4))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)

    def accuracy(model):
        return np.mean((model.probabilities(features[4_000:]) > 0.5) == labels[4_000:])

    interaction_model = fit_additive_model(features[:4_000], labels[:4_000], pairs=1)
    assert interaction_model.terms[-1].features == (1, 3)
    assert (
        accuracy(interaction_model)
        > 0.9
        > 0.6
        > accuracy(fit_additive_model(features[:4_000], labels[:4_000], 0))
    )


def test_learns_non_monotonic_feature_effect():
    features = np.random.default_rng(0).uniform(-1, 1, (3_000, 2))
    model = fit_additive_model(features, (abs(features[:, 0]) < 0.3).astype(float))
    low, middle, high = model.probabilities(np.array([[-5.0, 0], [0, 0], [0.8, 0]]))
    assert max(low, high) < 0.1 and middle > 0.9


def test_probabilities_match_row_by_row_table_lookups():
    features = np.random.default_rng(0).integers(0, 9, (400, 3)).astype(float)
    model = fit_additive_model(
        features, (features[:, 0] * features[:, 1] > 12).astype(float), pairs=2
    )
    test_features = np.concatenate(
        [features[:50], features[:50] + 0.5, [[-1e9, 1e9, 0]]]
    )
    expected = []
    for row in test_features:
        log_odds = model.intercept
        for term in model.terms:
            bins = [
                sum(edges < row[feature_idx])
                for feature_idx, edges in zip(term.features, term.edges)
            ]
            log_odds += term.table[tuple(bins)]
        expected.append(1 / (1 + np.exp(-log_odds)))
    assert np.allclose(model.probabilities(test_features), expected)


def test_training_sample_selects_lowest_hashes(spark):
    ids_df = spark.range(20_000).toDF("doc_id")
    hashed_ids = sorted(collect_rows(ids_df.select(xxhash64("doc_id"), "doc_id")))
    expected = in_order((doc_id,) for _, doc_id in hashed_ids[:300])
    assert collect_rows(quality._sample_by_hash(ids_df, 300)) == expected


def test_edge_case_rows_are_scored_and_filtered_by_text_only(spark):
    # Synthetic low-quality examples: uppercase every second text and add exclamation marks.
    texts = [" ".join(random_words(n, 50)) for n in range(120)]
    train_rows = [
        (n, text.upper().replace(" ", "!! ") if n % 2 else text)
        for n, text in enumerate(texts)
    ]
    labels = [(n, 1 - n % 2) for n in range(120)] + [
        (None, 0),
        (0, None),
        (0, 1),
        (999, 0),
    ]
    documents = make_corpus(spark, [*train_rows, train_rows[0], (None, "x"), (2, None)])
    model = quality.fit(
        with_colliding_columns(documents, "label"),
        make_df(spark, labels, LABELS_SCHEMA),
        100,
    )
    good_text = train_rows[0][1]
    bad_text = train_rows[1][1]
    rows = [
        (None, good_text),
        (1, good_text),
        (1, good_text),
        (2, bad_text),
        (3, None),
        (4, ""),
        (5, bad_text * 5_000),
    ]
    edge_case_df = with_colliding_columns(make_corpus(spark, rows), "score")
    scored_df = quality.with_scores(edge_case_df, model)
    assert_colliding_columns_preserved(scored_df)
    scores = dict(collect_rows(scored_df, "doc_id", "score"))
    assert scores[None] == scores[1] > 0.8 > 0.2 > max(scores[2], scores[5])
    assert 0 < scores[3] == scores[4] < 1
    filtered_df = quality.filter_by_quality(edge_case_df, model)
    assert filtered_df.columns == edge_case_df.columns
    assert collect_rows(filtered_df, "doc_id", "text") == in_order(
        row for row in rows if scores[row[0]] >= 0.3
    )


def test_score_defaults_to_one_half_without_labels(spark):
    documents = make_corpus(spark, [(1, "text")])
    model = quality.fit(documents, make_df(spark, [], LABELS_SCHEMA))
    assert collect_rows(quality.with_scores(documents, model), "score") == [(0.5,)]
    assert quality.filter_by_quality(make_corpus(spark, []), model).isEmpty()


def test_plan_has_high_recall_on_held_out_labels(spark, data_root):
    sample_dir = data_root / "sf0.1"
    labels_df = spark.read.parquet(str(sample_dir / "labels.parquet"))
    held_out_df = (
        plans.quality_scores(spark, str(sample_dir))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    fraction_correct = avg((col("predicted") == col("quality")).cast("int"))
    recall = dict(
        collect_rows(
            held_out_df.groupBy("quality").agg(fraction_correct.alias("recall"))
        )
    )
    assert recall[1] > 0.99 and recall[0] > 0.95
