"""Extract the paths and value types of each JSON line for ``quality.schemas``."""

import json
import json.scanner
import sys
from collections import Counter
from collections.abc import Iterator
from typing import Any, NoReturn

import pyarrow as pa
from pyspark import cloudpickle

# Integers outside the signed 64-bit range get a separate type because they overflow bigint.
HUGE_INTEGER = "huge integer"
_JSON_TYPE_NAMES = {
    dict: "object",
    list: "list",
    str: "text",
    int: "integer",
    float: "fraction",
    bool: "boolean",
    type(None): "null",
}

# `steps` holds path segments (".name" or "[]"); `kinds` holds a line's value types at that path.
COUNTS_SCHEMA = "steps array<string>, kinds array<string>, lines bigint"


def count_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield line counts by JSON path and value types for each batch."""
    schema = pa.schema(
        {
            "steps": pa.list_(pa.string()),
            "kinds": pa.list_(pa.string()),
            "lines": pa.int64(),
        }
    )
    decoder = _build_decoder()
    for batch in batches:
        counts = Counter()
        for line in batch.column(0).to_pylist():
            try:
                value = _decode(decoder, line or "")
            except json.JSONDecodeError:
                continue
            if isinstance(value, dict):
                counts.update(_collect_types_by_path(value).items())
        rows = [
            {
                "steps": [_replace_lone_surrogates(segment) for segment in path],
                "kinds": sorted(json_types),
                "lines": line_count,
            }
            for (path, json_types), line_count in counts.items()
            if path
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _build_decoder() -> json.JSONDecoder:
    return json.JSONDecoder(
        parse_int=_parse_bounded_int, parse_constant=_reject_constant
    )


def _decode(decoder: json.JSONDecoder, line: str) -> Any:
    """Decode JSON of any depth, falling back to pure Python at the C scanner's stack limit."""
    try:
        return decoder.decode(line)
    except RecursionError:
        fallback_decoder = _build_decoder()
        original_limit = sys.getrecursionlimit()
        fallback_decoder.scan_once = json.scanner.py_make_scanner(fallback_decoder)
        sys.setrecursionlimit(original_limit + 2 * (line.count("{") + line.count("[")))
        try:
            return fallback_decoder.decode(line)
        finally:
            sys.setrecursionlimit(original_limit)


def _collect_types_by_path(root: dict) -> dict[tuple[str, ...], tuple[str, ...]]:
    types_by_path, queue = {}, [((), root)]
    for path, value in queue:
        json_type = _JSON_TYPE_NAMES[type(value)]
        if json_type == "object":
            queue += [((*path, "." + name), child) for name, child in value.items()]
        elif json_type == "list":
            queue += [((*path, "[]"), child) for child in value]
        elif json_type == "integer" and not -(2**63) <= value < 2**63:
            json_type = HUGE_INTEGER
        seen_types = types_by_path.get(path, ())
        if json_type not in seen_types:
            types_by_path[path] = (*seen_types, json_type)
    return types_by_path


def _parse_bounded_int(digits: str) -> int:
    """Parse only enough digits to detect 64-bit overflow, as Python rejects very long integers."""
    return int(digits[:24])


def _reject_constant(constant: str) -> NoReturn:
    raise json.JSONDecodeError(f"{constant} is not JSON", constant, 0)


def _replace_lone_surrogates(segment: str) -> str:
    """Replace unpaired surrogates, which JSON escapes allow, with ``?`` to match Spark."""
    return segment.encode("utf-8", "replace").decode()


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
