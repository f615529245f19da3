"""Schema inference, schema drift detection and field profiling for raw JSON."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    arrays_overlap,
    col,
    collect_set,
    count,
    count_if,
    explode,
    forall,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    stack,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import IntegralType

from eventlake.operators.joins import lookup
from eventlake.quality import json_shapes
from eventlake.quality.json_shapes import HUGE_INTEGER
from eventlake.scratch import materialize


def count_json_shapes(lines_df: DataFrame) -> DataFrame:
    """Count lines by JSON path (``steps``) and the value types at that path (``kinds``).

    Spark has no expression to traverse JSON of unknown depth, and its schema inference merges types
    that must stay distinct here, so each task traverses its lines in Python and emits only counts.
    """
    return (
        lines_df.select("line")
        .mapInArrow(json_shapes.count_shapes, json_shapes.COUNTS_SCHEMA)
        .groupBy("steps", "kinds")
        .agg(F.sum("lines").alias("lines"))
    )


def infer_schema(lines_df: DataFrame) -> DataFrame:
    """Infer one schema for all JSON objects and return each leaf's ``path`` and ``data_type``.

    64-bit integers map to ``bigint``, other numbers to ``double`` and booleans to ``boolean``.
    Everything else maps to ``string``, including paths that mix objects or lists with another type.
    Descendants of those paths are omitted.
    """
    entry = struct("steps", "kind")
    # Add a placeholder so lists that are always empty still get an element type.
    placeholder = struct(
        array_append("steps", "[]").alias("steps"), lit("null").alias("kind")
    )
    entries = when(col("kind") == "list", array(entry, placeholder)).otherwise(
        array(entry)
    )
    entries_df = (
        count_json_shapes(lines_df)
        .withColumn("kind", explode("kinds"))
        .select(inline(entries))
    )
    json_types = array_remove(collect_set("kind"), "null")
    paths_df = materialize(
        entries_df.groupBy(_format_path(col("steps")).alias("path")).agg(
            json_types.alias("kinds"), F.min("steps").alias("steps")
        )
    )

    def has_only_types(*allowed: str) -> Column:
        has_types = array_size("kinds") > 0
        return has_types & forall("kinds", lambda json_type: json_type.isin(*allowed))

    leaves_df = paths_df.filter(~has_only_types("object") & ~has_only_types("list"))
    data_type = (
        when(has_only_types("integer"), "bigint")
        .when(has_only_types("integer", HUGE_INTEGER, "fraction"), "double")
        .when(has_only_types("boolean"), "boolean")
        .otherwise("string")
    )
    segments = col("steps")
    ancestors = transform(
        segments,
        lambda _, depth: when(depth > 0, _format_path(F.slice(segments, 1, depth))),
    )
    mixed_type_df = leaves_df.filter(arrays_overlap("kinds", lit(["object", "list"])))
    descendants_df = leaves_df.select(
        "path", explode(ancestors).alias("ancestor")
    ).join(mixed_type_df.select(col("path").alias("ancestor")), "ancestor", "left_semi")
    return leaves_df.join(descendants_df, "path", "left_anti").select(
        "path", data_type.alias("data_type")
    )


def detect_schema_drift(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    """Compare line counts by JSON path and value type between two batches.

    ``status`` is ``new`` for pairs only in the second batch, ``gone`` for pairs only in the first,
    and ``both`` otherwise. A type change appears as one ``gone`` row and one ``new`` row.
    """
    zero = lit(0).cast("bigint")
    line_count = col("lines")
    counts_df = (
        count_json_shapes(first_df)
        .withColumns({"first": line_count, "second": zero})
        .unionByName(
            count_json_shapes(second_df).withColumns(
                {"first": zero, "second": line_count}
            )
        )
    )
    json_types = transform(
        "kinds", lambda json_type: regexp_replace(json_type, HUGE_INTEGER, "integer")
    )
    status = (
        when(col("first_lines") == 0, "new")
        .when(col("second_lines") == 0, "gone")
        .otherwise("both")
    )
    return (
        counts_df.withColumn("kind", explode(array_distinct(json_types)))
        .groupBy(_format_path(col("steps")).alias("path"), "kind")
        .agg(F.sum("first").alias("first_lines"), F.sum("second").alias("second_lines"))
        .withColumn("status", status)
    )


def profile_fields(df: DataFrame, group_col: Column, paths: Sequence[str]) -> DataFrame:
    """Compute row, null and exact distinct counts for each field, grouped by ``group_col``.

    Exact counts shuffle every distinct value, so the rows are kept narrow: a numeric ``cell`` ID
    encodes the group and field, and integers are counted separately from strings. Each field is
    read once but ``group_col`` up to three times, so materialize ``df`` if it is costly to compute.
    """
    wide_df = df.select(
        group_col, *[col(path).alias(f"_{index}") for index, path in enumerate(paths)]
    )
    group_key = wide_df.columns[0]
    first_cell = col("first_cell")
    # Materialize so the generated IDs are stable across uses and the planner knows the group count.
    groups_df = materialize(
        wide_df.groupBy(group_key)
        .agg(count("*").alias("row_count"))
        .withColumn("first_cell", monotonically_increasing_id() * len(paths))
    )
    indexed_df = lookup(wide_df, groups_df, [group_key])
    pairs_by_type = defaultdict(list)
    for index, field in enumerate(wide_df.schema[1:]):
        data_type = "bigint" if isinstance(field.dataType, IntegralType) else "string"
        pairs_by_type[data_type].append(
            (first_cell + index, col(field.name).cast(data_type))
        )
    counts_df = reduce(
        DataFrame.union,
        [
            _count_nulls_and_distinct(indexed_df, pairs)
            for pairs in pairs_by_type.values()
        ],
    )
    return (
        groups_df.select("*", posexplode(lit(list(paths))).alias("position", "field"))
        .join(counts_df, col("cell") == first_cell + col("position"))
        .select(group_key, "field", "row_count", "null_count", "distinct_count")
    )


def _count_nulls_and_distinct(
    df: DataFrame, pairs: Sequence[tuple[Column, Column]]
) -> DataFrame:
    """Unpivot the (cell ID, value) ``pairs`` and count nulls and distinct values per cell."""
    return (
        df.select(stack(lit(len(pairs)), *chain(*pairs)).alias("cell", "value"))
        .groupBy("cell", "value")
        .agg(count_if(isnull("value")).alias("nulls"))
        .groupBy("cell")
        .agg(F.sum("nulls").alias("null_count"), count("value").alias("distinct_count"))
    )


def _format_path(segments: Column) -> Column:
    """Join path segments into a string such as ``payload.commits[].sha``."""
    return substr(array_join(segments, ""), lit(2))
