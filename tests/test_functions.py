"""Tests for timestamp functions, text functions and user-defined Python rules."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, datediff

from eventlake.functions import python_rules, text, times
from eventlake.jobs import texts
from eventlake.plans import steps
from eventlake.plans import texts as text_plans
from tests.builders import make_df
from tests.comparing import query, collect_rows

ACUTE = "\N{COMBINING ACUTE ACCENT}"
LINE_BREAKS = "\n\r\x0b\x0c\x1c\x1d\x1e\x85\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"
EDGE_CASE_CHARS = "aeiouAEIOUyİıéａ😀 \t\x1f" + ACUTE + LINE_BREAKS
BODIES = st.lists(
    st.none() | st.text(EDGE_CASE_CHARS) | st.text(), min_size=20, max_size=60
)


def evaluate(spark, data_type, values, column_fn):
    indexed_df = make_df(spark, f"n int, value {data_type}", enumerate(values))
    results = dict(collect_rows(indexed_df.select("n", column_fn(col("value")))))
    return [results[index] for index in range(len(values))]


def test_parse_utc_accepts_only_valid_timestamps_in_exact_format(spark):
    valid = ["2024-01-01T00:00:00Z", "2024-02-29T23:59:59Z", "1969-12-31T23:59:59Z"]
    invalid = [
        None,
        "",
        "2023-02-29T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T00:00:60Z",
        "0000-01-01T00:00:00Z",
        "2024-01-01T00:00:00.123Z",
        "2024-01-01T00:00:00+00:00",
        "2024-01-01 00:00:00Z",
        " 2024-01-01T00:00:00Z",
        "2024-01-01T00:00:00Z\n",
        "２024-01-01T00:00:00Z",
    ]
    expected = [datetime.fromisoformat(value[:-1]) for value in valid] + [None] * len(
        invalid
    )
    assert evaluate(spark, "string", valid + invalid, times.parse_utc) == expected


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.datetimes(datetime(1, 1, 8), datetime(9999, 1, 1)), min_size=20, max_size=60
    )
)
def test_datetime_parts_use_utc_regardless_of_session_time_zone(spark, timestamps):
    # 02:30 on this date falls in a daylight saving gap in the session time zone.
    timestamps = [
        ts.replace(microsecond=0) for ts in [*timestamps, datetime(2024, 3, 10, 2, 30)]
    ]

    def extract_parts(raw_timestamp):
        timestamp = times.parse_utc(raw_timestamp)
        parts = times.date_parts(timestamp) | times.clock_parts(timestamp)
        week_start = times.week_start(times.utc_date(timestamp))
        return array(*parts.values(), datediff(times.utc_date(timestamp), week_start))

    actual = evaluate(
        spark, "string", [ts.isoformat() + "Z" for ts in timestamps], extract_parts
    )
    assert actual == [[*ts.timetuple()[:6], ts.weekday()] for ts in timestamps]


def test_make_utc_timestamp_offsets_from_utc_midnight(spark):
    timestamp_df = spark.range(1).select(times.make_utc_timestamp(date(2024, 3, 10), 2))
    assert collect_rows(timestamp_df) == [(datetime(2024, 3, 10, 2),)]


@settings(max_examples=8, deadline=None)
@given(BODIES)
def test_line_splitting_matches_python_splitlines(spark, bodies):
    expected = [None if body is None else body.splitlines() for body in bodies]
    assert evaluate(spark, "string", bodies, text.lines_of) == expected


@settings(max_examples=8, deadline=None)
@given(BODIES)
def test_vowel_count_includes_only_ascii_vowels(spark, bodies):
    expected = [
        None if body is None else sum(map(body.count, "aeiouAEIOU")) for body in bodies
    ]
    assert evaluate(spark, "string", bodies, text.vowel_count) == expected


def test_count_characters_handles_regex_metacharacters_and_emoji(spark):
    def count_special_characters(value):
        return text.count_characters(value, "]^\\😀")

    assert evaluate(spark, "string", ["a-]^\\😀z"], count_special_characters) == [4]


@pytest.mark.parametrize(
    ("bodies", "vowels"), [([], 0), ([None, ""], 0), (["canción İ"] * 2, 4)]
)
def test_count_total_vowels_returns_single_non_null_total(spark, bodies, vowels):
    df = make_df(spark, "body string", [(body,) for body in bodies])
    assert collect_rows(texts.count_total_vowels(df, "body")) == [(vowels,)]


def test_apply_rule_accepts_custom_function_and_return_type(spark):
    def split_words(value):
        return python_rules.apply_rule(value, str.split, "array<string>")

    assert evaluate(spark, "string", ["a b", "", None], split_words) == [
        ["a", "b"],
        [],
        None,
    ]


def test_vowel_rule_ignores_accents(spark):
    def count_vowels(value):
        return python_rules.apply_rule(
            value, python_rules.vowels_without_accents, "bigint"
        )

    bodies = ["é", "e" + ACUTE, "İ", "yıæａ\N{CYRILLIC SMALL LETTER O}", "", None]
    assert evaluate(spark, "string", bodies, count_vowels) == [1, 1, 1, 0, 0, None]


@pytest.mark.parametrize(
    ("plan", "source"),
    [
        (text_plans.apply_user_function, "SELECT text_id, body FROM text_files"),
        (steps.map_python, "SELECT doc_id, text FROM documents"),
    ],
)
def test_plans_apply_rule_to_full_text(spark, data_root, plan, source):
    sample_dir = data_root / "sf0.001"
    rule = python_rules.vowels_without_accents
    expected = {
        key: body and rule(body)
        for key, body in collect_rows(query(sample_dir, source))
    }
    assert dict(collect_rows(plan(spark, str(sample_dir)))) == {
        key: 0 if count == "" else count for key, count in expected.items()
    }
