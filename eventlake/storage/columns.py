"""Schema evolution: merge a batch schema into the stored one by name, including nested fields."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    NullType,
    StructField,
    StructType,
)

# Ordered narrow to wide. Widening is lossless, and Spark can apply it when reading Parquet files.
_TYPE_PROMOTION_CHAINS = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))


class SchemaConflictError(ValueError):
    """Raised before any data is written when a batch is incompatible with the stored schema."""


@dataclass
class SchemaMergeResult:
    """The merged ``schema``, the ``added`` and ``promoted`` field paths, and any conflicts."""

    schema: StructType
    may_promote: bool = False
    added: list[str] = field(default_factory=list)
    promoted: list[str] = field(default_factory=list)
    problems: list[str] = field(default_factory=list)


def merge_schemas(
    stored_schema: StructType, batch_schema: StructType, allow_promotion: bool = False
) -> SchemaMergeResult:
    """Append new batch fields to the stored schema, recursing into structs, arrays and map values.

    Name matching is case-insensitive. Stored fields keep their names, order and types, except that
    ``allow_promotion`` picks the wider of two integer, floating-point or same-scale decimal types.
    """
    result = SchemaMergeResult(stored_schema, allow_promotion)
    result.schema = _merge_types(stored_schema, batch_schema.toNullable(), "", result)
    return result


def merge_schemas_or_raise(
    stored_schema: StructType,
    batch_schema: StructType,
    partition_keys: Sequence[str],
    allow_promotion: bool = False,
) -> SchemaMergeResult:
    """Run ``merge_schemas``, raising on conflicts or if a partition key is missing or changes type."""
    batch_columns = {name.lower() for name in batch_schema.names}
    missing_key_errors = [
        f"partition key {key} is missing"
        for key in partition_keys
        if key.lower() not in batch_columns
    ]
    result = merge_schemas(stored_schema, batch_schema, allow_promotion)
    promoted_paths = {path.lower() for path in result.promoted}
    key_type_errors = [
        f"partition key {key} must keep its type"
        for key in partition_keys
        if key.lower() in promoted_paths
    ]
    if errors := missing_key_errors + key_type_errors + result.problems:
        raise SchemaConflictError("; ".join(errors))
    return result


def _merge_types(
    stored_type: DataType, batch_type: DataType, path: str, result: SchemaMergeResult
) -> DataType:
    match stored_type, batch_type:
        case StructType(), StructType():
            return _merge_fields(stored_type, batch_type, path and path + ".", result)
        case ArrayType(), ArrayType():
            return ArrayType(
                _merge_types(
                    stored_type.elementType, batch_type.elementType, path + "[]", result
                )
            )
        case MapType(), MapType() if stored_type.keyType == batch_type.keyType:
            value_type = _merge_types(
                stored_type.valueType, batch_type.valueType, path + "[]", result
            )
            return MapType(stored_type.keyType, value_type)
    batch_type_name = batch_type.simpleString()
    stored_type_name = stored_type.simpleString()
    if result.may_promote and _is_wider(batch_type, stored_type):
        result.promoted.append(path)
        return batch_type
    is_compatible = batch_type_name == stored_type_name or (
        result.may_promote and _is_wider(stored_type, batch_type)
    )
    if not isinstance(batch_type, NullType) and not is_compatible:
        result.problems.append(
            f"{path} is {batch_type_name} but is stored as {stored_type_name}"
        )
    return stored_type


def _is_wider(wide: DataType, narrow: DataType) -> bool:
    if isinstance(wide, DecimalType) and isinstance(narrow, DecimalType):
        return wide.scale == narrow.scale and wide.precision > narrow.precision
    wide_name = wide.simpleString()
    narrow_name = narrow.simpleString()
    return any(
        narrow_name in chain[: chain.index(wide_name)]
        for chain in _TYPE_PROMOTION_CHAINS
        if wide_name in chain
    )


def _merge_fields(
    stored_schema: StructType,
    batch_schema: StructType,
    prefix: str,
    result: SchemaMergeResult,
) -> StructType:
    fields = {stored_field.name.lower(): stored_field for stored_field in stored_schema}
    if len({name.lower() for name in batch_schema.names}) < len(batch_schema):
        result.problems.append(
            f"some of {[prefix + name for name in batch_schema.names]} are one name"
        )
    for batch_field in batch_schema:
        name, path = batch_field.name.lower(), prefix + batch_field.name
        if stored_field := fields.get(name):
            data_type = _merge_types(
                stored_field.dataType, batch_field.dataType, path, result
            )
            fields[name] = StructField(
                stored_field.name, data_type, metadata=stored_field.metadata
            )
        elif _contains_null_type(batch_field.dataType):
            result.problems.append(f"new column {path} has no type")
        else:
            fields[name] = batch_field
            result.added.append(path)
    return StructType(list(fields.values()))


def _contains_null_type(data_type: DataType) -> bool:
    match data_type:
        case StructType(fields=fields):
            return not fields or any(
                _contains_null_type(nested_field.dataType) for nested_field in fields
            )
        case ArrayType(elementType=nested_type) | MapType(valueType=nested_type):
            return _contains_null_type(nested_type)
    return isinstance(data_type, NullType)
