"""Tests for parsing raw lines into curated records, commits and schemas. Bad lines are synthetic."""

import pytest

from eventlake import events
from eventlake.jobs import commits, merging
from eventlake.operators.nested import flatten
from eventlake.quality import schemas, validation
from tests.builders import at, event, make_df, lines
from tests.comparing import collect_rows

NON_OBJECT_LINES = [
    '{"type": "PushEvent", "repo": {"id": 1',
    '{"type": "PushEvent"} and more',
    '{"type": "PushEvent"}{"type": "PushEvent"}',
    '{"type": "PushEvent"},{"type": "PushEvent"}',
    '{"type": "PushEvent"}]',
    '{"type": "PushEvent",}',
    '[{"type": "PushEvent"}]',
    "{'type': 'PushEvent'}",
    '{"type": "PushEvent", "x": NaN}',
    '{"type": "PushEvent", "repo": {"id": oops}, "id": "1"}',
    '{"type": "PushEvent", "x": "a\tb"}',
    '"PushEvent"',
    "null",
]


def test_drops_lines_that_are_not_a_single_json_object(spark):
    assert events.parse_lines(lines(spark, [*NON_OBJECT_LINES, ""])).count() == 0
    assert schemas.count_json_shapes(lines(spark, [*NON_OBJECT_LINES, ""])).count() == 0


def test_type_mismatch_nulls_only_the_affected_field(spark):
    invalid_ids = ["7", 7.0, True, "", 2**63, {"id": 7}, [7]]
    raw = [
        event(repository_id=value, repository_name="r", user_id=1)
        for value in invalid_ids
    ]
    records = events.curate_lines(lines(spark, raw))
    result = collect_rows(records, "repository_id", "repository_name", "user_id")
    assert result == [(None, "r", 1)] * len(invalid_ids)


def test_string_fields_coerce_to_json_and_non_object_parents_yield_null(spark):
    raw = {"id": 12, "type": "ForkEvent", "repo": {"name": [1, None]}}
    raw |= {"actor": 5, "org": [{"id": 1}]}
    records = events.curate_lines(lines(spark, [raw]))
    assert collect_rows(
        records, "event_id", "repository_name", "user_id", "org_id"
    ) == [("12", "[1,null]", None, None)]


def test_event_type_filter_requires_exact_match(spark):
    event_types = [
        *events.CURATED_TYPES,
        "IssuesEvent",
        "pushevent",
        "PushEvent ",
        None,
    ]
    records = events.curate_lines(
        lines(spark, [event(event_type=name) for name in event_types])
    )
    assert collect_rows(records, "event_type") == [
        (name,) for name in sorted(events.CURATED_TYPES)
    ]


def test_prefilter_keeps_unicode_escaped_event_types(spark):
    stars = ['{"type": "WatchEvent"}', r'{"type": "\u0057atch\u0045vent"}']
    raw = lines(spark, [*stars, '{"type": "ForkEvent"}', ""])
    result = events.parse_and_flatten_lines(
        raw.filter(events.may_have_event_type(events.STAR)), ["event_type"]
    )
    assert collect_rows(result) == [(events.STAR,)] * 2


def test_curated_records_match_declared_schema(spark):
    records = events.curate_lines(
        lines(spark, [event(push_id=2**62), event(created_at="soon")])
    )
    assert records.schema.simpleString() == events.build_curated_schema().simpleString()
    cast_df = events.cast_ids_to_string(records)
    assert (
        cast_df.schema.simpleString()
        == events.build_curated_schema(text_ids=True).simpleString()
    )
    assert set(
        collect_rows(cast_df, "push_id", "created_at", "year", "hour", "ts")
    ) == {
        (str(2**62), at(), 2024, 0, 1704067200),
        (None, None, None, None, None),
    }


def test_flatten_handles_null_structs_and_special_characters_in_names(spark):
    df = make_df(
        spark, "`a.b` struct<`c d`: struct<e: int>>, f array<int>", [(None, [1])]
    )
    assert flatten(df).columns == ["a.b_c d_e", "f"]
    assert collect_rows(flatten(df)) == [(None, [1])]


def test_flatten_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="a_b"):
        flatten(make_df(spark, "a struct<b: int>, a_b int", []))


def test_validation_reports_first_failure_reason_per_line(spark):
    cases = {
        " \t": "blank",
        NON_OBJECT_LINES[0]: "malformed",
        "{}": "no_id",
        '{"id": 1, "type": null}': "no_type",
        '{"id": 1, "type": "X", "repo": {"id": "1"}}': "bad_time",
    }
    template = '{"id": 1, "type": "X", "created_at": "2024-01-01T00:00:00Z", %s}'
    cases |= {
        template % '"org": {"id": 9223372036854775808}': "bad_number",
        template % '"payload": {"push_id": 1e3}': "bad_number",
        template % '"actor": {"id": ""}': "bad_number",
        template % '"repo": {"id": null}, "org": "none", "extra": 1.5': None,
    }
    assert (
        dict(
            collect_rows(
                validation.validate_lines(lines(spark, cases)), "line", "reason"
            )
        )
        == cases
    )


def test_commits_preserve_array_positions_with_invalid_elements(spark):
    elements = [
        {"sha": "a", "message": "x\ny", "distinct": False},
        5,
        None,
        {"sha": 7, "message": None, "distinct": "true"},
    ]
    raw = [
        event() | {"payload": {"commits": value}}
        for value in (elements, [], None, "many")
    ]
    commits_df = commits.push_commits(lines(spark, raw))
    result = collect_rows(commits_df, "commit_no", "sha", "message", "is_distinct")
    assert result == [
        (1, "a", "x\ny", False),
        (2, None, None, None),
        (3, None, None, None),
        (4, "7", None, None),
    ]


def test_deduplication_keeps_all_events_with_null_id(spark):
    ids = ["a", None, "a", None]
    raw = [event(event_id=value, repository_name=str(n)) for n, value in enumerate(ids)]
    deduplicated_df = merging.first_copies(
        events.curate_lines(lines(spark, raw), keep=["line_id"])
    )
    result = collect_rows(deduplicated_df, "line_id", "repository_name", "copies")
    assert result == [(1, "0", 2), (2, "1", 1), (4, "3", 1)]


def test_schema_inference_widens_types_and_falls_back_to_string_on_conflict(spark):
    raw = [
        {
            "n": 1,
            "f": 1,
            "big": 2**63,
            "b": True,
            "e": "",
            "m": {"x": {"y": 1}},
            "l": [],
            "o": {},
        },
        {
            "n": None,
            "N": "x",
            "f": 0.5,
            "e": 1,
            "m": 2,
            "deep": [[{"k": 1}], None],
            "z": None,
        },
        {"either": [1], "": 1},
        {"either": {"k": 1}, "": {"k": 1}},
    ]
    assert dict(collect_rows(schemas.infer_schema(lines(spark, raw)))) == {
        "n": "bigint",
        "N": "string",
        "f": "double",
        "big": "double",
        "b": "boolean",
        "e": "string",
        "m": "string",
        "l[]": "string",
        "deep[][].k": "bigint",
        "z": "string",
        "either": "string",
        "": "string",
    }


def test_schema_drift_counts_lines_not_values(spark):
    old_df = lines(spark, [{"a": [1, 2**70, 1.0], "old": None}])
    new_df = lines(spark, [{"a": [1]}, {"a": ["1"]}])
    assert set(collect_rows(schemas.detect_schema_drift(old_df, new_df))) == {
        ("a", "list", 1, 2, "both"),
        ("a[]", "integer", 1, 1, "both"),
        ("a[]", "fraction", 1, 0, "gone"),
        ("a[]", "text", 0, 1, "new"),
        ("old", "null", 1, 0, "gone"),
    }
