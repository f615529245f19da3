"""Line splitting and vowel counts for text columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, length, posexplode, try_divide

from eventlake.functions import text
from eventlake.functions.totals import total


def split_lines(df: DataFrame, column: str) -> DataFrame:
    """Explode a text column into one row per ``line``, numbered from 1 in ``line_no``."""
    other_columns = [name for name in df.columns if name != column]
    lines = df.select(
        *other_columns, posexplode(text.lines_of(column)).alias("line_no", "line")
    )
    return lines.withColumn("line_no", col("line_no") + 1)


def count_total_vowels(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the total number of ``vowels`` in ``column``, or 0 if there are none."""
    return df.agg(total(text.vowel_count(column)).alias("vowels"))


def compute_vowel_rates(df: DataFrame, column: str, group_key: str) -> DataFrame:
    """Return the document, character and vowel counts and the vowel rate per ``group_key``."""
    counts_df = df.groupBy(group_key).agg(
        count("*").alias("documents"),
        total(length(column)).alias("characters"),
        total(text.vowel_count(column)).alias("vowels"),
    )
    return counts_df.withColumn("vowel_rate", try_divide("vowels", "characters"))
