"""Helpers for building the identifiers, literals and clauses of table management SQL."""

import re
from collections.abc import Mapping, Sequence


def validate_identifier(name: str) -> str:
    """Lowercase a namespace or table name for the catalog; raise unless it is a simple identifier."""
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(f"{name!r} is no valid name.")
    return name.lower()


def unqualified_name(name: str, namespace: str) -> str:
    """Return the unqualified table name; raise if its qualifiers do not match ``namespace``."""
    *qualifiers, table_name = name.lower().split(".")
    if qualifiers and qualifiers != namespace.split(".")[-len(qualifiers) :]:
        raise ValueError(f"{name} does not lie in {namespace}.")
    return validate_identifier(table_name)


def quoted(text: str | None) -> str:
    """Return ``text`` as an escaped SQL string literal, or ``NULL`` for None."""
    if text is None:
        return "NULL"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def format_properties(properties: Mapping[str, str]) -> str:
    """Format properties or options as ``'key' = 'value', ...``."""
    return ", ".join(
        f"{quoted(key)} = {quoted(value)}" for key, value in properties.items()
    )


def table_layout_clauses(
    partition_keys: Sequence[str], properties: Mapping[str, str]
) -> str:
    """Build the ``PARTITIONED BY`` and ``TBLPROPERTIES`` clauses of ``CREATE TABLE``."""
    clauses = []
    if partition_keys:
        clauses.append(
            f"PARTITIONED BY ({', '.join(f'`{key}`' for key in partition_keys)})"
        )
    if properties:
        clauses.append(f"TBLPROPERTIES ({format_properties(properties)})")
    return " ".join(clauses)
