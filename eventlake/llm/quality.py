"""Score document quality with an additive model over document-level text features."""

import math
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, struct, xxhash64

from eventlake.llm import batches
from eventlake.llm.additive_model import AdditiveModel, fit_additive_model
from eventlake.llm.batches import Batches, Columns
from eventlake.llm.frames import digest, stored

MAX_TRAINING_ROWS = 50_000
THRESHOLD = 0.3

BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "sentence_mark": b".?",
    "exclamation": b"!",
    "comma": b",;:",
    "symbol": b"#$%&*+<=>@\\^_`{|}~",
    "line_break": b"\n",
    "non_ascii": bytes(range(128, 256)),
}

FEATURES = (
    "log_words",
    "word_length",
    "distinct_word_share",
    "vocabulary_growth",
    "top_word_share",
    "short_word_share",
    "repeated_line_share",
    "words_per_line",
    *[f"{name}_share" for name in BYTE_CLASSES],
)

_BYTE_CLASS_MATRIX = np.array(
    [[code in members for members in BYTE_CLASSES.values()] for code in range(256)],
    float,
)


def extract_text_features(text: bytes) -> list[float]:
    """Return the feature vector in ``FEATURES`` order, or all zeros if the text has no words."""
    words = text.lower().split()
    if not words:
        return [0.0] * len(FEATURES)
    word_counts = Counter(words)
    num_words = len(words)
    word_lengths = np.fromiter(map(len, words), np.int64, num_words)
    lines = [line for line in text.splitlines() if line.strip()]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return [
        math.log(num_words),
        word_lengths.mean(),
        len(word_counts) / num_words,
        math.log1p(len(word_counts)) / math.log1p(num_words),
        max(word_counts.values()) / num_words,
        np.count_nonzero(word_lengths <= 3) / num_words,
        1 - len(set(lines)) / len(lines),
        num_words / len(lines),
        *(byte_counts @ _BYTE_CLASS_MATRIX / len(text)),
    ]


def fit(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Fit a model that predicts ``labels.quality`` (0 or 1 per ``doc_id``) from ``text`` alone.

    Samples at most ``max_training_rows`` labelled documents by id hash and collects only their
    features. Null ids and labels are ignored, multiple labels for an id are averaged, and duplicate
    rows count once. If there are no labelled documents, every score is 0.5.
    """
    doc_labels = stored(
        labels.filter(col("quality").isNotNull())
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(avg(col("quality").cast("double")).alias("label"))
    )
    sample = _sample_by_hash(doc_labels, max_training_rows)
    labelled = documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
    keyed = labelled.select(
        xxhash64("doc_id", digest("text")).alias("key"), "label", "text"
    )
    schema = "key long, label double, features array<double>"
    featurized = batches.map_batches(keyed, _featurize_batches, schema)
    table = featurized.distinct().orderBy("key").limit(max_training_rows).toArrow()
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(features, table["label"].to_numpy())


def with_scores(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add a ``score`` column with the probability of label 1. Null text is treated as empty."""
    return batches.with_computed_columns(
        documents,
        ["text"],
        "score double",
        lambda texts: [model.probabilities(_build_feature_matrix(texts))],
    )


def filter_by_quality(
    documents: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged and including duplicates."""

    def filter_batches(row_batches: Batches) -> Iterator[Columns]:
        for batch in batches.slice_batches(row_batches):
            texts = batch["row"].field("text")
            yield [
                batch["row"].filter(
                    model.probabilities(_build_feature_matrix(texts)) >= threshold
                )
            ]

    packed = documents.select(struct("*").alias("row"))
    return batches.map_batches(packed, filter_batches, packed.schema).select("row.*")


def _sample_by_hash(df: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest ``doc_id`` hashes.

    With only a limit, every task would send ``sample_size`` rows to a single partition. Hashes are
    uniform, so prefiltering on a threshold with a margin of eight standard deviations leaves only
    slightly more than ``sample_size`` rows in total.
    """
    fraction = (sample_size + 8 * math.sqrt(sample_size) + 64) / max(1, df.count())
    id_hash = xxhash64("doc_id")
    max_hash = min(int(fraction * 2**64), 2**64 - 1) - 2**63
    return df.filter(id_hash <= max_hash).orderBy(id_hash, "doc_id").limit(sample_size)


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array(
        [extract_text_features(text) for text in batches.to_utf8_bytes(texts)]
    )


def _featurize_batches(labelled: Batches) -> Iterator[Columns]:
    for batch in batches.slice_batches(labelled):
        yield batch["key"], batch["label"], list(_build_feature_matrix(batch["text"]))
