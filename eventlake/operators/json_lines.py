"""Strict parsing of one JSON object per line."""

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    exists,
    explode,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from eventlake.functions.expressions import let

_UNLIMITED = str(2**31 - 1)
_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}

# Envelope field names are randomized so that input lines cannot collide with or spoof them.
_RANDOM_TOKEN = uuid.uuid4().hex[:12]
_ITEMS, _LAST, _CLOSED, _COMPLAINT = (f"{prefix}{_RANDOM_TOKEN}" for prefix in "ilcx")

# The only parser limit that is not configurable. Longer names match no schema, so they are blanked.
_MAX_FIELD_NAME_LENGTH = 50_000
_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_STRING = f'"{_CHARACTER}*+"'
_SHORT_STRING = f'"{_CHARACTER}{{0,8000}}+"'
_UP_TO_LONG_NAME = rf'\G((?:[^"]++|{_SHORT_STRING}|{_STRING}(?!\s*:))*+){_STRING}'

# The parser reformats numbers read into string fields: 1.50 as 1.5, 1e3 as 1000.0, -0 as 0 and
# 1e999 as "Infinity", including inside arrays and objects. Other integers are unaffected.
_REFORMATTED_NUMBER_PATTERN = r'\A(?:-?\d++[.E]|0\z|"-?Infinity|[\[{])'
_UP_TO_FRACTION = (
    rf'\G((?:[^"\d-]++|{_STRING}|(?!-0)-?\d++(?![.eE]))*+)([-\d][\d.eE+-]*+)'
)
_NUMBER_MARKER = f"n{_RANDOM_TOKEN}"


def with_parsed_json(
    df: DataFrame, schema: StructType, output_col: str, input_col: str = "line"
) -> DataFrame:
    """Parse ``input_col`` into the struct ``output_col``; null unless it is one whole JSON object.

    A type mismatch nulls only the affected value. ``suspect`` is true for lines with a type
    mismatch and for malformed lines. There is no limit on length or nesting depth. A non-string
    value in a string field is returned as compact JSON with its number literals preserved.

    Spark's JSON reader accepts arrays of objects and ignores content after the first value, so two
    concatenated lines would parse as one. To detect this, each line is wrapped in an envelope: an
    array in which it must be the only element before a sentinel.
    """
    prefix = f'{{"{_ITEMS}":['
    suffix = f',{{"{_LAST}":true}}],"{_CLOSED}":true}}'
    line = _blank_long_field_names(col(input_col))
    envelope = concat(lit(prefix), line, lit(suffix))
    item_schema = StructType([*schema, StructField(_LAST, BooleanType())])
    envelope_schema = (
        StructType()
        .add(_ITEMS, ArrayType(item_schema))
        .add(_CLOSED, "boolean")
        .add(_COMPLAINT, "string")
    )
    options = _OPTIONS | {"columnNameOfCorruptRecord": _COMPLAINT}

    def validate_envelope(parsed: Column) -> Column:
        items = parsed[_ITEMS]
        is_suspect = parsed[_COMPLAINT].isNotNull()
        # A corrupt record is a type mismatch or a syntax error. Reparse without types to tell which.
        has_valid_syntax = (
            ~is_suspect | from_json(envelope, f"{_CLOSED} boolean", _OPTIONS)[_CLOSED]
        )
        is_single_object = (array_size(items) == 2) & get(items, 1)[_LAST]
        restored = _restore_number_literals(line, get(items, 0), item_schema)
        value = when(parsed[_CLOSED] & is_single_object & has_valid_syntax, restored)
        return struct(value.alias("value"), is_suspect.alias("suspect"))

    result = col("_reading")
    return (
        with_column_computed_once(
            df,
            "_reading",
            let(from_json(envelope, envelope_schema, options), validate_envelope),
        )
        .withColumns(
            {
                output_col: result["value"].dropFields(_LAST),
                "suspect": result["suspect"],
            }
        )
        .drop("_reading")
    )


def parse_validated_json(json_col: Column | str, schema: StructType | str) -> Column:
    """Parse JSON already validated by ``with_parsed_json``, using the same parsing rules."""
    line = _blank_long_field_names(
        col(json_col) if isinstance(json_col, str) else json_col
    )
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return let(
        from_json(line, schema, _OPTIONS),
        lambda parsed: _restore_number_literals(line, parsed, schema),
    )


def with_column_computed_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate its expensive expression only once per row.

    The optimizer inlines a column's expression into every filter on that column. Wrapping it in a
    generator prevents this, while filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, explode(array(expression)))


def _blank_long_field_names(line: Column) -> Column:
    is_long = octet_length(line) > _MAX_FIELD_NAME_LENGTH
    return when(is_long, regexp_replace(line, _UP_TO_LONG_NAME, '$1""')).otherwise(line)


def _restore_number_literals(
    line: Column, parsed: Column, schema: StructType
) -> Column:
    """Restore the original number literals from ``line`` in the string fields of ``parsed``.

    A line is reparsed only if one of its string fields looks reformatted. Its non-integer literals
    are first quoted and prefixed with a marker so that the parser leaves them unchanged.
    """
    string_schema = _prune_to_string_fields(schema)
    if string_schema is None:
        return parsed
    marked_line = regexp_replace(line, _UP_TO_FRACTION, f'$1"{_NUMBER_MARKER}$2"')
    reparsed = from_json(marked_line, string_schema, _OPTIONS)
    restored = let(
        reparsed, lambda marked: _restore_string_fields(marked, parsed, schema)
    )
    return when(_may_be_reformatted(parsed, string_schema), restored).otherwise(parsed)


def _prune_to_string_fields(data_type: DataType) -> DataType | None:
    """Keep only strings and their enclosing structs and arrays. Return None if there are none."""
    match data_type:
        case StructType(fields=fields):
            pruned_fields = [
                (field.name, _prune_to_string_fields(field.dataType))
                for field in fields
            ]
            return (
                StructType(
                    [
                        StructField(name, pruned)
                        for name, pruned in pruned_fields
                        if pruned
                    ]
                )
                or None
            )
        case ArrayType(elementType=element_type) if pruned := _prune_to_string_fields(
            element_type
        ):
            return ArrayType(pruned)
    return data_type if isinstance(data_type, StringType) else None


def _may_be_reformatted(value: Column, string_schema: DataType) -> Column:
    match string_schema:
        case StructType(fields=fields):
            return reduce(
                or_,
                (
                    _may_be_reformatted(value[field.name], field.dataType)
                    for field in fields
                ),
            )
        case ArrayType(elementType=element_type):
            return exists(value, lambda item: _may_be_reformatted(item, element_type))
    return value.rlike(_REFORMATTED_NUMBER_PATTERN)


def _restore_string_fields(
    marked: Column, value: Column, data_type: DataType
) -> Column:
    if _prune_to_string_fields(data_type) is None:
        return value
    match data_type:
        case StructType(fields=fields):
            restored_fields = [
                _restore_string_fields(
                    marked[field.name], value[field.name], field.dataType
                ).alias(field.name)
                for field in fields
            ]
            return when(value.isNotNull(), struct(*restored_fields))
        case ArrayType(elementType=element_type):
            return zip_with(
                marked,
                value,
                lambda marked_item, item: _restore_string_fields(
                    marked_item, item, element_type
                ),
            )
    return regexp_replace(marked, f'"?{_NUMBER_MARKER}([^"]*+)"?', "$1")
