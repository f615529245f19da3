"""Line and vowel counts over text files, documents and commit messages."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from eventlake.functions import python_rules, text
from eventlake.jobs import commits, texts
from eventlake.sources import extracts


def vowel_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vowels across all text files."""
    return texts.count_total_vowels(
        extracts.read_table(spark, data_dir, "text_files"), "body"
    )


def split_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each text file into numbered lines and count the vowels per line."""
    bodies_df = extracts.read_table(spark, data_dir, "text_files").select(
        "text_id", "body"
    )
    return texts.split_lines(bodies_df, "body").withColumn(
        "vowels", text.vowel_count("line")
    )


def apply_user_function(
    spark: SparkSession,
    data_dir: str,
    rule: Callable[[str], Any] = python_rules.vowels_without_accents,
    result_type: str = "bigint",
) -> DataFrame:
    """Apply a Python ``rule`` to each text file. The default counts vowels, accented or not."""
    result = python_rules.apply_rule("body", rule, result_type).alias("result")
    return extracts.read_table(spark, data_dir, "text_files").select("text_id", result)


def document_vowel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vowel-to-character ratio of the documents in each language."""
    return texts.compute_vowel_rates(
        extracts.read_table(spark, data_dir, "documents"), "text", "lang"
    )


def commit_message_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits, message lines and message vowels per repository."""
    return commits.compute_message_stats(
        commits.push_commits(extracts.first_download(spark, data_dir))
    )
