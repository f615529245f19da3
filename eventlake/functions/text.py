"""Line splitting and character counting for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    element_at,
    length,
    regexp_replace,
    split,
    transform,
)

VOWELS = "aeiouAEIOU"

# Matches CRLF as a single line break, plus LF, CR, VT, FF, U+001C to U+001E, NEL, LS and PS.
_LINE_BREAK = r"\r\n|[\n\r\x0B\f\x1C-\x1E\x85\x{2028}\x{2029}]"


def count_characters(text: Column | str, characters: str) -> Column:
    """Count occurrences of any of ``characters`` in ``text``. Null inputs return null.

    Matching is case-sensitive, because lowercasing first would turn U+0130 into an ``i``.
    """
    escaped_chars = "".join(rf"\x{{{ord(character):X}}}" for character in characters)
    return length(regexp_replace(text, f"[^{escaped_chars}]+", "")).cast("bigint")


def vowel_count(text: Column | str) -> Column:
    """Count uppercase and lowercase ASCII vowels, excluding accented letters and ``y``."""
    return count_characters(text, VOWELS)


def lines_of(text: Column | str) -> Column:
    """Split ``text`` into lines without terminators. A trailing line break adds no empty line."""
    return transform(array(split(text, _LINE_BREAK)), _drop_trailing_empty)[0]


def _drop_trailing_empty(pieces: Column) -> Column:
    trailing_empty_count = (element_at(pieces, -1) == "").cast("int")
    return F.slice(pieces, 1, array_size(pieces) - trailing_empty_count)
