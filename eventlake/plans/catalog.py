"""Plan lookup by name for the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventlake.plans import (
    checks,
    ingest,
    predictions,
    reports,
    steps,
    streams,
    tables,
    texts,
)

Plan = Callable[[SparkSession, str], DataFrame]


def get_all_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in (
            ingest,
            tables,
            checks,
            texts,
            reports,
            predictions,
            streams,
            steps,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
