"""Running a caller's Python function on the executors, for rules that SQL cannot state."""

import sys
import unicodedata
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import udf
from pyspark.sql.types import DataType

from eventlake.functions.text import VOWELS


def apply_rule(
    value: Column | str, rule: Callable[[Any], Any], result_type: DataType | str
) -> Column:
    """``rule(value)`` for every row, moved to Python in Arrow batches. Null gives null."""

    def skipping_nulls(item: Any) -> Any:
        return None if item is None else rule(item)

    return udf(skipping_nulls, result_type, useArrow=True)(value)


def vowels_without_accents(text: str) -> int:
    """Count vowels after splitting accents from their letters, so that ``é`` counts as ``e``."""
    decomposed = unicodedata.normalize("NFD", text)
    return sum(map(decomposed.count, VOWELS))


# The rules here travel with the task, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
