"""Corpus pipeline that filters, deduplicates, mixes and tokenizes raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve their input columns, regardless of column names. Every stage processes
texts without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from eventlake.llm import byte_bpe, mixing, plans, quality, simhash, substring_dedup
from eventlake.llm.frames import stored
from eventlake.sources.extracts import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table in ``sf_dir``.

    All documents are kept if there are no labels. Only the text is scored, with null treated as
    empty, so duplicate rows are either all kept or all dropped.
    """
    return quality.filter_by_quality(
        docs, plans.train_quality_model(spark, docs, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id (nulls last).

    Null and empty texts form a single group. Duplicate rows always share a group.
    """
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 35 or more words and update ``n_chars``.

    Documents with every word removed are dropped. Those with nothing removed, including null texts,
    are unchanged. Duplicate rows match each other, so they are all dropped if they have at least
    35 words and all kept otherwise.
    """
    # Pack the other columns into a struct to avoid name collisions with those the operator adds.
    metadata = struct("*").withField("text", lit(""))
    cleaned = substring_dedup.remove_duplicate_substrings(
        docs.select(metadata.alias("row"), "text")
    )
    has_removals = col("n_removed") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = when(has_removals, F.length("text")).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", length.cast(docs.schema["n_chars"].dataType))
    should_keep = ~has_removals | (col("n_removed") < col("n_words"))
    return cleaned.filter(should_keep).select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample larger-than-average sources and interleave all sources evenly.

    Any contiguous range of the output has the target proportions, so its files can be read in any
    order. Null is treated as its own source. Each row counts once, regardless of duplicates or text.
    """
    return mixing.mix(docs, mixing.compute_temperature_weights(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``; ``round_trips`` flags whether they decode to the original.

    No rows are dropped. Null and empty texts produce no tokens.
    """
    encoded = byte_bpe.encode(docs, plans.load_default_vocabulary(), decode_again=True)
    round_trips = col("decoded") == coalesce("text", lit("")).cast("binary")
    return encoded.withColumn("round_trips", round_trips).drop("text", "decoded")


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
