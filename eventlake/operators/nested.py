"""Conversions between nested structs and flat columns."""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructType


def build_nested_schema(leaf_types: Mapping[str, DataType]) -> StructType:
    """Build a nested schema from a mapping of dotted leaf paths to data types."""
    schema = StructType()
    for path, data_type in leaf_types.items():
        *parents, leaf = path.split(".")
        struct = schema
        for parent in parents:
            if parent not in struct.names:
                struct.add(parent, StructType())
            struct = struct[parent].dataType
        struct.add(leaf, data_type)
    return schema


def leaf_paths(
    schema: StructType, prefix: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    """Yield the path to each leaf field in schema order. Arrays and maps count as leaves."""
    for field in schema:
        path = (*prefix, field.name)
        if isinstance(field.dataType, StructType):
            yield from leaf_paths(field.dataType, path)
        else:
            yield path


def flatten(df: DataFrame, separator: str = "_") -> DataFrame:
    """Flatten each leaf field into a column named after its path. Null structs yield nulls."""
    paths = list(leaf_paths(df.schema))
    names = [separator.join(path) for path in paths]
    collisions = sorted(
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    )
    if collisions:
        raise ValueError(
            f"Several fields would become {collisions}; choose another separator."
        )
    return df.select(
        [
            _get_leaf_column(path).alias(name)
            for path, name in zip(paths, names, strict=True)
        ]
    )


def _get_leaf_column(path: tuple[str, ...]) -> Column:
    root_col = col("`" + path[0].replace("`", "``") + "`")
    return reduce(lambda parent, name: parent.getField(name), path[1:], root_col)
