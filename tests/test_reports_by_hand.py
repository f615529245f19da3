"""Test reports on small synthetic event sets against hand-computed results."""

from datetime import date

import pytest

from eventlake.analytics import repositories
from eventlake.events import FORK, PULL_REQUEST, STAR
from eventlake.plans import checks, reports
from tests.builders import as_line, at, event, flat, make_df, make_nested_events
from tests.comparing import assert_same_rows, collect_rows

MONDAY = date(2024, 1, 1)
NEXT_MONDAY = date(2024, 1, 8)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a report on a raw event history and collects its rows."""

    def run(plan, raw_events: list[dict]) -> list[tuple]:
        history_df = make_nested_events(spark, raw_events).selectExpr(
            "*", "CAST(NULL AS timestamp) AS archive_hour"
        )
        history_df.write.parquet(str(tmp_path / "event_history.parquet"))
        return collect_rows(plan(spark, str(tmp_path)))

    return run


@pytest.fixture
def check(spark, tmp_path):
    """Return a function that runs a check on two downloads and collects its rows.

    Each download maps hour offsets from the start of 2024 to archive lines.
    """

    def run(plan, original: dict, refetched: dict) -> list[tuple]:
        for table_name, download in (
            ("archive_lines", original),
            ("refetched_lines", refetched),
        ):
            file_lines = [
                (f"2024-01-{1 + hour // 24:02d}-{hour % 24}.json.gz", as_line(line))
                for hour, lines in download.items()
                for line in lines
            ]
            rows = [(line_id, *row) for line_id, row in enumerate(file_lines)]
            lines_df = make_df(
                spark, "line_id bigint, file_name string, line string", rows
            )
            lines_df.write.parquet(str(tmp_path / f"{table_name}.parquet"))
        return collect_rows(plan(spark, str(tmp_path)))

    return run


def make_user_event(user, repository_id=1, kind=STAR, when=at(), **fields) -> dict:
    return event(
        user_id=user,
        repository_id=repository_id,
        event_type=kind,
        created_at=when,
        **fields,
    )


def make_pull_request_event(number, action, second, **fields) -> dict:
    return make_user_event(
        1, kind=PULL_REQUEST, when=at(second), number=number, action=action, **fields
    )


def test_organization_rollup_counts_distinct_users_at_each_level(report):
    raw_events = [
        event(org_id=5, repository_id=1, user_id=7, number_of_commits=2),
        event(org_id=5, repository_id=1, user_id=7, number_of_commits=2),
        event(org_id=5, user_id=7),
        event(org_id=6, repository_id=2, number_of_commits=1),
        event(org_id=6, repository_id=2, user_id=8, event_type="IssuesEvent"),
        event(repository_id=3, user_id=9),
    ]
    expected = [
        ("repository", 5, 1, 2, 1, 4),
        ("repository", 5, None, 1, 1, 0),
        ("repository", 6, 2, 1, 0, 1),
        ("organization", 5, None, 3, 1, 4),
        ("organization", 6, None, 1, 0, 1),
        ("total", None, None, 4, 1, 5),
    ]
    assert_same_rows(report(reports.organization_rollup, raw_events), expected)


def test_language_share_counts_distinct_pull_requests_per_week(report):
    end_of_week = 7 * 86_400 - 1
    raw_events = [
        make_pull_request_event(1, "opened", 0, language="Go"),
        make_pull_request_event(1, "closed", end_of_week, language="Go"),
        make_pull_request_event(2, "opened", 5, language="Go"),
        make_pull_request_event(2, "edited", 6, language="go"),
        make_pull_request_event(3, "opened", 7),
        make_pull_request_event(1, "reopened", end_of_week + 1, language="Go"),
        make_pull_request_event(None, "opened", 8, language="C"),
    ]
    expected = [
        (MONDAY, "Go", 2, 0.5),
        (MONDAY, "go", 1, 0.25),
        (MONDAY, None, 1, 0.25),
        (NEXT_MONDAY, "Go", 1, 1.0),
    ]
    assert_same_rows(report(reports.language_share_by_week, raw_events), expected)


def test_weekly_active_users_use_seven_day_rolling_window(report):
    raw_events = [
        make_user_event(user, when=at(days=day))
        for user, day in [(1, 0), (1, 0), (2, 0), (2, 6), (3, 7)]
    ]
    expected = [(MONDAY, 2, 2, 2), (date(2024, 1, 7), 1, 2, 0), (NEXT_MONDAY, 1, 2, 1)]
    assert_same_rows(
        report(reports.rolling_active_users, [*raw_events, make_user_event(None)]),
        expected,
    )


def test_retention_counts_users_who_skip_a_week(report):
    user_days = [(1, 0), (1, 6), (2, 3), (2, 14), (3, 7), (3, 20), (4, 1)]
    expected = [(MONDAY, 0, 3, 1.0), (MONDAY, 2, 1, 1 / 3), (NEXT_MONDAY, 0, 1, 1.0)]
    actual = report(
        reports.weekly_retention,
        [make_user_event(user, when=at(days=day)) for user, day in user_days],
    )
    assert_same_rows(actual, [*expected, (NEXT_MONDAY, 1, 1, 1.0)])


def test_trending_requires_five_stars_and_over_three_times_baseline(report):
    star_counts = [(1, 0, 14), (1, 7, 6), (1, 8, 5), (2, 0, 4), (2, 0, 4)]
    raw_events = [
        make_user_event(user, repo, when=at(days=day))
        for repo, day, count in star_counts
        for user in range(count)
    ]
    expected = [(MONDAY, 1, 14, 0, 14.0), (date(2024, 1, 9), 1, 5, 6, 35 / 13)]
    assert_same_rows(report(reports.trending_repositories, raw_events), expected)


def test_funnel_requires_steps_in_order(report):
    def make_funnel_events(user, star_second, fork_second, opened_second):
        user_events = [
            make_user_event(user, when=at(star_second)),
            make_user_event(user, kind=FORK, when=at(fork_second)),
        ]
        return [
            *user_events,
            make_user_event(
                user, kind=PULL_REQUEST, when=at(opened_second), action="opened"
            ),
        ]

    raw_events = [
        *make_funnel_events(1, 5, 5, 5),
        *make_funnel_events(2, 5, 7, 6),
        *make_funnel_events(3, 5, 4, 9),
        make_user_event(4, 2, FORK),
    ]
    assert report(reports.star_fork_pull_funnel, raw_events) == [(1, 3, 2, 1)]


def test_pull_request_lifecycle_classifies_merged_closed_and_open(report):
    raw_events = [
        make_pull_request_event(1, "opened", 10),
        make_pull_request_event(1, "closed", 70, merged=True),
        make_pull_request_event(1, "reopened", 80),
    ]
    raw_events += [
        make_pull_request_event(2, "closed", 20, merged=False),
        make_pull_request_event(2, "reopened", 20),
    ]
    raw_events += [
        make_pull_request_event(3, "closed", 20),
        make_pull_request_event(3, "reopened", 21),
    ]
    raw_events += [
        make_pull_request_event(4, "closed", 5, merged=True),
        make_pull_request_event(4, "opened", 6),
        make_pull_request_event(5, "edited", 0),
    ]
    assert report(reports.pull_request_lifecycle, raw_events) == [
        (1, 1, "merged", at(10), at(70), 60),
        (1, 2, "closed", None, None, None),
        (1, 3, "open", None, None, None),
        (1, 4, "merged", at(6), at(5), None),
    ]


def test_core_contributors_cover_80_percent_of_commits(report):
    pushes = [
        (1, 1, 4),
        (1, 1, 4),
        (1, 2, 2),
        (1, 3, 0),
        *[(2, user, 1) for user in range(6)],
    ]
    raw_events = [
        event(repository_id=repo, user_id=user, number_of_commits=n)
        for repo, user, n in pushes
    ]
    expected = [(1, 10, 2, 0.8, 1), (2, 6, 6, 1 / 6, 5)]
    assert_same_rows(report(reports.commit_concentration, raw_events), expected)


def test_volume_anomalies_use_hour_of_day_baseline(report):
    volumes = {0: 2, 24: 3, 48: 9, 72: 4}
    raw_events = [
        event(created_at=at(hours=hour))
        for hour, count in volumes.items()
        for _ in range(count)
    ]
    midnight_rows = [
        (at(hours=hour), count, 3.5, 1.0, count == 9) for hour, count in volumes.items()
    ]
    empty_hour_rows = [
        (at(hours=hour), 0, 0.0, 0.0, False) for hour in range(72) if hour % 24
    ]
    assert_same_rows(
        report(reports.hourly_volume_anomalies, raw_events),
        midnight_rows + empty_hour_rows,
    )


def test_multi_year_gap_is_filled_with_hourly_rows(report):
    raw_events = [event(), event(created_at=at(hours=25_000))]
    actual = report(reports.hourly_volume_anomalies, raw_events)
    assert len({hour for hour, *_ in actual}) == len(actual) == 25_001
    assert sum(event_count for _, event_count, *_ in actual) == 2


def test_archive_gaps_span_midnight_and_end_at_next_file(spark, tmp_path, check):
    requests = [
        (MONDAY, None),
        (date(2024, 1, 2), date(2024, 1, 2)),
        (NEXT_MONDAY, MONDAY),
    ]
    requests_df = make_df(spark, "start_date date, end_date date", requests)
    requests_df.write.parquet(str(tmp_path / "download_requests.parquet"))
    actual = check(checks.archive_gap_report, {0: ["x"], 20: [""]}, {26: ["x"]})
    gaps = [(1, 19, 19), (21, 25, 5), (27, 47, 21)]
    assert_same_rows(
        actual, [(at(hours=first), at(hours=last), n) for first, last, n in gaps]
    )


def test_overwrite_preview_counts_moved_event_as_neither_lost_nor_new(check):
    def make_push(event_id, hour):
        return event(event_id=event_id, created_at=at(hours=hour))

    original = {
        0: [
            make_push("gone", 0),
            make_push("gone", 0),
            make_push("moved", 0),
            make_push("safe", 5),
        ]
    }
    refetched = {
        1: [
            make_push("late", 0),
            make_push("moved", 1),
            make_push(None, 1),
            event(created_at="soon"),
        ]
    }
    expected = [(at(), 3, 1, 1, 1), (at(hours=1), 0, 2, 0, 0), (None, 0, 1, 0, 0)]
    assert_same_rows(
        check(checks.overwrite_loss_preview, original, refetched), expected
    )


def test_redelivery_diff_compares_only_last_line_per_event_in_shared_files(check):
    def make_event(event_id, repository_name, **fields):
        return event(event_id=event_id, repository_name=repository_name, **fields)

    original = {
        0: [
            make_event("a", "x"),
            make_event("a", "y"),
            make_event("b", "x"),
            make_event("c", "x"),
        ]
    }
    refetched = {
        0: [make_event("a", "y", user_id=1), make_event("b", "z"), make_event("d", "x")]
    }
    actual = check(
        checks.redelivery_diff, original | {1: [make_event("e", "x")]}, refetched
    )
    changes = [("b", "changed"), ("c", "removed"), ("d", "added")]
    assert actual == [("2024-01-01-0.json.gz", *change) for change in changes]


def test_archive_is_flagged_truncated_at_twenty_estimated_missing_events(check):
    def make_events(hour, last_second, count):
        return [event(created_at=at(last_second, hours=hour))] * count

    original = {
        0: make_events(0, 1_799, 20),
        1: make_events(1, 1_799, 19),
        2: make_events(0, 0, 1),
    }
    assert check(checks.broken_off_archives, original, {}) == [
        (at(), 20, at(1_799), 20.0, True),
        (at(hours=1), 19, at(1_799, hours=1), 19.0, False),
        (at(hours=2), 0, None, None, True),
    ]


def test_name_history_across_days(spark):
    names_by_hour = {0: "a", 1: "b", 2: "a", 24: "a", 25: "b", 72: "a", 96: "a"}
    raw_events = [
        event(repository_id=1, repository_name=name, created_at=at(hours=hour))
        for hour, name in names_by_hour.items()
    ]
    assert collect_rows(repositories.build_name_history(flat(spark, raw_events))) == [
        (1, 1, "a", at(), at(hours=1)),
        (1, 2, "b", at(hours=1), at(hours=2)),
        (1, 3, "a", at(hours=2), at(hours=25)),
        (1, 4, "b", at(hours=25), at(hours=72)),
        (1, 5, "a", at(hours=72), None),
    ]
