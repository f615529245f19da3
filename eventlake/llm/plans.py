"""Query plans that run each operator on a directory of tables, given ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``embeddings``
(vec_id, embedding, label) and ``pages`` (page_id, url, html). When an operator outputs text or ids,
its plan returns their digests so that runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from eventlake import scratch
from eventlake.llm import (
    byte_bpe,
    class_lm,
    embedding_dedup,
    mixing,
    neighbours,
    quality,
    sharding,
    simhash,
    substring_dedup,
    url_reputation,
)
from eventlake.llm.additive_model import AdditiveModel
from eventlake.llm.url_reputation import UrlRule
from eventlake.sources.extracts import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
NUM_SHARDS = 16

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word spans; return each document's word counts and cleaned text hash."""
    cleaned = substring_dedup.remove_duplicate_substrings(_read_texts(spark, data_dir))
    whitespace_pattern = r"[\t-\r][ \t-\r]*| [ \t-\r]+"
    text = trim(regexp_replace(coalesce("text", lit("")), whitespace_pattern, " "))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2(text, 256).alias("kept_sha256")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.find_nearest_neighbours(queries, embeddings, NUM_NEIGHBOURS)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    texts = _read_texts(spark, data_dir)
    encoded = byte_bpe.encode(
        texts, load_default_vocabulary(), packed=True, decode_again=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate component id."""
    grouped = simhash.near_duplicates(_read_texts(spark, data_dir))
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return grouped.select("doc_id", fingerprint, "component_id")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 16 shuffled, row-balanced shards and read back each row's location.

    ``law`` names the balancing strategy. Shards are not keyed by id, so ``grown_shard`` (a row's
    shard after adding one more shard) is null.
    """
    documents = read_table(spark, data_dir, "documents")
    written = sharding.write_shards(
        documents, scratch.new_scratch_folder(spark, "shards"), NUM_SHARDS
    )
    content = coalesce("text", lit("")).cast("binary")
    return written.select(
        "doc_id",
        (length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allow or block using ``URL_RULES``, falling back to host reputation."""
    pages = read_table(spark, data_dir, "pages")
    outcomes = url_reputation.label_pages_by_content(pages)
    classified = url_reputation.classify_urls(
        pages.select("page_id", "url"), outcomes, URL_RULES
    )
    return classified.drop("url")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability with a class-based LM fit on 6/7 of the corpus."""
    documents = _read_texts(spark, data_dir).withColumn("held_out", _in_fold(2, of=7))
    model = class_lm.fit(documents.filter(~col("held_out")))
    return class_lm.score(documents, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained on an 80% split of the labels."""
    documents = _read_texts(spark, data_dir)
    scored = quality.with_scores(
        documents, train_quality_model(spark, documents, data_dir)
    )
    predicted = (col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", predicted
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edge count and component id at cosine 0.98 within its label."""
    embeddings = read_table(spark, data_dir, "embeddings")
    grouped = embedding_dedup.near_duplicates(embeddings, within=["label"])
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule whole documents using temperature weights that downweight large sources.

    Every document is scheduled. Those that are not ``used`` come last.
    """
    documents = read_table(spark, data_dir, "documents")
    scheduled = mixing.schedule_mixture(
        documents, mixing.compute_temperature_weights(documents)
    )
    return scheduled.withColumn("used", col("position").isNotNull())


def load_default_vocabulary(folder: str | None = None) -> byte_bpe.Vocabulary:
    """Load the multilingual BPE vocabulary from ``folder`` (default: ``$TOKENIZER_DIR``)."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return byte_bpe.Vocabulary.from_rank_file(path)


def train_quality_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> AdditiveModel:
    """Train a quality model on the labels in ``data_dir``, holding out 20% for testing."""
    labels = read_table(spark, data_dir, "labels")
    return quality.fit(documents, labels.filter(~_in_fold(0, of=5)))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
