"""Tests for JSON parsing edge cases. All input is synthetic, and some is deliberately malformed."""

import pytest

from eventlake import events
from eventlake.jobs.commits import push_commits
from eventlake.quality import schemas, validation
from tests.builders import lines
from tests.comparing import in_order, collect_rows

PUSH_PREFIX = '{"id":"1","type":"PushEvent","created_at":"2024-01-01T00:00:00Z"'

NON_OBJECT_LINES = [
    PUSH_PREFIX + '}],"x":[1',
    PUSH_PREFIX + '}],"closed":true}',
    PUSH_PREFIX + "},{}",
    PUSH_PREFIX + ',"x":[{}',
    PUSH_PREFIX + ',"x":' + "[" * 30_000,
    PUSH_PREFIX + ',"' + "k" * 60_000 + '\\q":1}',
]

OVERSIZED_CASES = {
    "deep": (
        PUSH_PREFIX + ',"x":' + "[" * 1_100 + "1" + "]" * 1_100 + "}",
        "x" + "[]" * 1_100,
        "bigint",
    ),
    "long number": (PUSH_PREFIX + ',"x":' + "9" * 5_000 + "}", "x", "double"),
    "long text": (
        PUSH_PREFIX + ',"repo":{"name":"' + "n" * 21_000_000 + '"}}',
        "repo.name",
        "string",
    ),
    "long name": (
        PUSH_PREFIX + ',"' + 'k\\"' * 30_000 + '" :true}',
        'k"' * 30_000,
        "boolean",
    ),
}


def test_malformed_lines_cannot_escape_json_envelope(spark):
    malformed_df = lines(spark, NON_OBJECT_LINES)
    assert events.curate_lines(malformed_df).isEmpty()
    assert collect_rows(validation.validate_lines(malformed_df), "reason") == [
        ("malformed",)
    ] * len(NON_OBJECT_LINES)
    assert schemas.infer_schema(malformed_df).isEmpty()


@pytest.mark.parametrize("case", OVERSIZED_CASES)
def test_validation_and_schema_inference_accept_oversized_objects(spark, case):
    line, path, data_type = OVERSIZED_CASES[case]
    oversized_df = lines(spark, [line])
    assert collect_rows(
        validation.validate_lines(oversized_df), "event.id", "reason"
    ) == [("1", None)]
    assert (path, data_type) in collect_rows(schemas.infer_schema(oversized_df))


def test_numbers_in_string_fields_preserve_original_format(spark):
    numbers = [
        "1.50",
        "1e3",
        "-0",
        "0",
        "-0.0",
        "2E+2",
        "1e999",
        "-1e-999",
        "0." + "1" * 40,
    ]
    values = [*numbers, "9" * 30, '[1.10,{"a 2.50":"\\"3.50","b":-1E0},true,7]']
    raw_lines = [f'{{"id":{value},"type":"PushEvent"}}' for value in values]
    raw_lines += [
        f'{PUSH_PREFIX},"repo":{{"id":5,"name":{value}}},"actor":{{"id":1.0}}}}'
        for value in values
    ]
    curated_df = events.curate_lines(lines(spark, raw_lines))
    expected = [(value, None, None, None) for value in values]
    expected += [("1", value, 5, None) for value in values]
    actual = collect_rows(
        curated_df, "event_id", "repository_name", "repository_id", "user_id"
    )
    assert actual == in_order(expected)


def test_commit_fields_preserve_numeric_strings_and_number_format(spark):
    commits = (
        '{"sha":1.0e1,"message":"1.50 [\\u00e9]"},{"sha":"[2.50]","message":[ 2.50 ]}'
    )
    commits_df = push_commits(
        lines(spark, [f'{PUSH_PREFIX},"payload":{{"commits":[{commits}]}}}}'])
    )
    assert collect_rows(commits_df, "sha", "message") == [
        ("1.0e1", "1.50 [é]"),
        ("[2.50]", "[2.50]"),
    ]


def test_mistyped_values_are_reported_in_original_format(spark):
    mistyped_line = (
        f'{PUSH_PREFIX},"repo":{{"id":7.50}},"actor":{{"id":"8"}},"org":{{"id":null}}}}'
    )
    mistyped_df = validation.find_mistyped_values(
        lines(spark, [mistyped_line, mistyped_line[:-1], PUSH_PREFIX + "}"])
    )
    expected = [(1, "actor.id", "8"), (1, "repo.id", "7.50")]
    assert collect_rows(mistyped_df, "line_id", "field", "written") == expected


def test_invalid_commit_does_not_affect_other_commits(spark):
    commits = [
        '{"sha":"a","distinct":true}',
        '{"sha":"b","author":{"n":1,"n":2},"message":"two\\nlines","distinct":"yes"}',
        "7",
        "null",
        '[{"sha":"in a list"}]',
    ]
    commits_with_string = ['"{\\"sha\\":\\"in a text\\"}"', '{"sha":"c"}']
    pushes = [
        f'{PUSH_PREFIX},"payload":{{"commits":[{",".join(items)}]}}}}'
        for items in (commits, commits_with_string)
    ]
    commits_df = push_commits(lines(spark, pushes))
    assert collect_rows(
        commits_df, "line_id", "commit_no", "sha", "message", "is_distinct"
    ) == in_order(
        [
            (1, 1, "a", None, True),
            (1, 2, "b", "two\nlines", None),
            *[(1, commit_no, None, None, None) for commit_no in (3, 4, 5)],
            (2, 1, None, None, None),
            (2, 2, "c", None, None),
        ]
    )
