"""Helpers for running NumPy and Arrow code on executors in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlake.llm.frames import columns_except
from eventlake.shipping import ship_library

SLICE_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[Any]


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields each batch as array-like columns."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            arrays = [
                _to_arrow_array(values, field.type)
                for values, field in zip(columns, arrow_schema)
            ]
            yield pa.record_batch(arrays, names=arrow_schema.names)
        # Workers are reused, so Arrow's allocator would otherwise hold peak memory indefinitely.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    added_schema: str,
    compute: Callable[..., Columns],
) -> DataFrame:
    """Add the columns in ``added_schema`` by applying ``compute`` to arrays of ``input_cols``."""
    added_fields = StructType.fromDDL(added_schema).fields
    passthrough_cols = columns_except(df, [field.name for field in added_fields])
    selected_cols = [
        *passthrough_cols,
        *(name for name in input_cols if name not in passthrough_cols),
    ]
    input_indices = [selected_cols.index(name) for name in input_cols]
    num_passthrough = len(passthrough_cols)
    # Use positional column names because Spark parses a dot in a name as nested field access.
    positional_df = df.select(*[f"`{name}`" for name in selected_cols]).toDF(
        *map(str, range(len(selected_cols)))
    )

    def append_columns(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            computed = compute(*[batch.column(index) for index in input_indices])
            yield [*batch.columns[:num_passthrough], *computed]

    schema = StructType([*positional_df.schema.fields[:num_passthrough], *added_fields])
    return map_batches(positional_df, append_columns, schema).toDF(
        *passthrough_cols, *schema.names[num_passthrough:]
    )


def slice_batches(batches: Batches, slice_bytes: int = SLICE_BYTES) -> Batches:
    """Slice batches to about ``slice_bytes``, as text processing uses many times the input size."""
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * slice_bytes // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def align_batches_to_groups(batches: Batches, keys: Sequence[str]) -> Batches:
    """Rebatch rows so that no group spans batches. Input must be sorted by non-null ``keys``."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = np.flatnonzero(flag_group_starts(batch, keys))[-1]
        if last_group_start:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def flag_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal ``keys``."""
    is_group_start = np.arange(batch.num_rows) == 0
    for key in keys:
        values = batch[key].to_numpy()
        is_group_start[1:] |= values[1:] != values[:-1]
    return is_group_start


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to bytes, so ``split`` and ``lower`` are ASCII-only. Nulls become empty."""
    return texts.cast(pa.binary()).fill_null(b"").to_pylist()


def to_list_array(values: Any, lengths: Sequence[int] | np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a float64 matrix, one row per list."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values, data_type)
