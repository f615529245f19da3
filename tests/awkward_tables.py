"""Small edge-case input tables with many ties, boundary values, nulls and malformed lines.

All data, including the malformed text, is synthetic.
"""

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from eventlake import events
from tests.builders import at, event, utc

EVENT_TYPES = [
    *events.CURATED_TYPES,
    events.STAR,
    events.PUSH,
    "IssuesEvent",
    "pushevent",
    None,
]
BAD_TIMES = [
    None,
    "",
    "soon",
    "2024-02-30T00:00:00Z",
    "2024-01-01T24:00:00Z",
    "2024-01-01T00:00:00.5Z",
    "2024-01-01T00:00:00+01:00",
    "2024-1-1T0:0:0Z",
    "2024-01-01T00:00:00Z\n",
]
BAD_LINES = [
    "",
    " \t",
    "null",
    "{}",
    "[1, 2]",
    "<html>",
    '{"type": "PushEvent", "repo": {"id": 1',
    '{"type": "PushEvent"}{"type": "PushEvent"}',
    '{"type": "PushEvent", "repo": 7, "payload": [1]}',
]
FILE_NAMES = [
    "2024-01-01-0.json.gz",
    "2024-01-01-1.json.gz",
    "2024-01-01-23.json.gz",
    "2024-01-02-0.json.gz",
    "2024-01-02-12.json.gz",
    "2024-01-02-07.json.gz",
    "2024-02-30-1.json.gz",
    "_notes/draft [1].txt",
]
TEXTS = [
    None,
    "",
    "\n",
    "a\n\n",
    "a\r\nb\rc",
    "İı é e\N{COMBINING ACUTE ACCENT} ａ 😀",
    "x\x0b\x0c\x1c\x85\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}E",
]

# Day boundaries and the retention cutoff, with offsets around each job's gap threshold.
BASE_TIMES = [
    at(),
    at(days=1),
    at(days=-1),
    at(days=-28, hours=6),
    at(days=-21),
    at(days=-7),
]
OFFSET_SECONDS = [0, 1, 59, 60, 899, 900, 901, 1799, 1800, 1801, 3600, 3601]

_USER = pa.struct(
    {"id": pa.int64(), **dict.fromkeys(["login", "url", "avatar_url"], pa.string())}
)
_SIDE = pa.struct({"repo": pa.struct({"language": pa.string()})})
_PULL_REQUEST = {
    "merged": pa.bool_(),
    **dict.fromkeys(["additions", "deletions", "changed_files"], pa.int64()),
    "base": _SIDE,
    "head": _SIDE,
}
_PAYLOAD = {
    **dict.fromkeys(["push_id", "size", "distinct_size"], pa.int64()),
    **dict.fromkeys(["ref", "action"], pa.string()),
    "number": pa.int64(),
    "pull_request": pa.struct(_PULL_REQUEST),
    "forkee": pa.struct({"id": pa.int64(), "full_name": pa.string()}),
}
_TRIP = {
    "vendor_id": pa.int64(),
    "trip_id": pa.int64(),
    "trip_distance": pa.float32(),
    "fare_amount": pa.float64(),
    "store_and_fwd_flag": pa.string(),
}
_LINES = {"line_id": pa.int64(), "file_name": pa.string(), "line": pa.string()}
SCHEMAS = {
    "event_history": {
        **dict.fromkeys(["id", "type", "created_at"], pa.string()),
        "repo": pa.struct({"id": pa.int64(), "name": pa.string(), "url": pa.string()}),
        "actor": _USER,
        "org": _USER,
        "payload": pa.struct(_PAYLOAD),
        "archive_hour": pa.timestamp("us", "UTC"),
    },
    "archive_lines": _LINES,
    "refetched_lines": _LINES,
    "download_requests": {
        "request_id": pa.int64(),
        "start_date": pa.date32(),
        "end_date": pa.date32(),
    },
    "trips": _TRIP,
    "trip_corrections": {
        "correction_id": pa.int64(),
        **_TRIP,
        "tip_amount": pa.float64(),
        "voided": pa.bool_(),
    },
    "text_files": {"text_id": pa.int64(), "body": pa.string()},
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
}


def write_tables(folder: Path, seed: int = 0) -> None:
    """Write all input tables into ``folder``."""
    rng = random.Random(seed)
    _write(
        folder,
        event_history=_history(rng),
        archive_lines=_lines(rng, 500, FILE_NAMES),
        refetched_lines=_lines(rng, 40, [*FILE_NAMES[1:3], "2024-01-03-5.json.gz"]),
        download_requests=[
            (1, date(2023, 12, 31), date(2024, 1, 1)),
            (2, date(2024, 1, 1), None),
            (3, date(2024, 1, 3), date(2024, 1, 2)),
            (4, date(2024, 2, 28), date(2024, 3, 10)),
        ],
        trips=[_random_trip(rng) for _ in range(120)],
        trip_corrections=[
            (
                correction_id,
                *_random_trip(rng),
                rng.choice([None, 1.5]),
                rng.choice([None, False, True]),
            )
            for correction_id in rng.sample(range(1000), 40)
        ],
        text_files=list(enumerate(TEXTS * 2)),
        documents=[
            (n, text, rng.choice(["en", "EN", None]))
            for n, text in enumerate(TEXTS * 2)
        ],
    )


def write_empty_tables(folder: Path) -> None:
    """Write all input tables into ``folder`` without any rows."""
    _write(folder, **dict.fromkeys(SCHEMAS, []))


def _write(folder: Path, **tables: list) -> None:
    for name, rows in tables.items():
        records = [
            row if isinstance(row, dict) else dict(zip(SCHEMAS[name], row))
            for row in rows
        ]
        table = pa.Table.from_pylist(records, pa.schema(SCHEMAS[name]))
        pq.write_table(table, folder / f"{name}.parquet")


def _random_event(rng: random.Random, base_times: list) -> dict:
    time = rng.choice(base_times) + timedelta(
        seconds=rng.choice(OFFSET_SECONDS) - rng.choice(OFFSET_SECONDS)
    )
    fields = {
        "event_id": str(rng.randrange(400)),
        "event_type": rng.choice(EVENT_TYPES),
        "created_at": time if rng.random() < 0.93 else rng.choice(BAD_TIMES),
        "repository_id": rng.choice([1, 1, 1, 2**40, *range(2, 10)]),
        "repository_name": rng.choice(
            ["a/b", "a/b", "a/b", "A/b", "a/ü", "a/😀", "a/ａ"]
        ),
        "user_id": rng.choice([1, 1, 1, -5, *range(2, 9)]),
        "user_name": rng.choice(["ann", "Ann", "x[bot]", "x[bot] ", "x[BOT]", ""]),
        "org_id": rng.choice([None, 1, 2]),
        "push_id": 2**62 + rng.randrange(9),
        "number_of_commits": rng.choice([-1, 0, 1, 1, 4, 20]),
        "language": rng.choice(["Go", "go", "Zig", ""]),
        "action": rng.choice(["opened", "closed", "reopened", "Closed"]),
        "number": rng.randrange(4),
        "merged": rng.random() < 0.3,
        "additions": rng.randrange(50),
        "fork_id": rng.randrange(5, 60),
    }
    null_fields = {name: None for name in fields if rng.random() >= 0.95}
    return event(**fields | null_fields)


def _history(rng: random.Random) -> list[dict]:
    rows = [_random_event(rng, BASE_TIMES) for _ in range(2500)]
    rows += [
        event(event_id=str(n), user_id=77, created_at=at(n * 3 - 30)) for n in range(25)
    ]
    rows += [
        event(event_type=events.FORK, repository_id=parent_id, fork_id=parent_id + 1)
        for parent_id in range(100, 109)
    ]
    for row in rows:
        row["archive_hour"] = utc(
            rng.choice(BASE_TIMES) + timedelta(hours=rng.randrange(-1, 4))
        )
        if rng.random() < 0.03:
            row[rng.choice(["repo", "actor", "org", "payload"])] = None
    return rows + rng.sample(rows, 100)


def _lines(rng: random.Random, count: int, file_names: list[str]) -> list[tuple]:
    def generate_line() -> str:
        if rng.random() < 0.08:
            return rng.choice(BAD_LINES)
        raw_event = _random_event(rng, BASE_TIMES[:2])
        raw_event["payload"]["commits"] = [
            rng.choice(
                [{"sha": rng.choice("abc"), "message": text, "distinct": True}, {}, 5]
            )
            for text in rng.sample(TEXTS, rng.randrange(3))
        ]
        if rng.random() < 0.3:
            channel = rng.choice(["api", None])
            retries = rng.choice([1, "2"])
            raw_event["origin"] = {"channel": channel, "retries": retries}
        if rng.random() < 0.1:
            raw_event[rng.choice(["repo", "actor"])]["id"] = rng.choice(
                ["7", 7.5, True]
            )
        return json.dumps(raw_event, ensure_ascii=rng.random() < 0.5)

    return [
        (index * 3, rng.choice(file_names), generate_line()) for index in range(count)
    ]


def _random_trip(rng: random.Random) -> tuple:
    edge_values = [None, 0.0, -1.0, float("nan"), float("inf")]
    return (
        rng.choice([None, 1, 1, 1, 2**35]),
        rng.choice([None, *range(60)]),
        rng.choice([*edge_values, *[rng.uniform(0.1, 9)] * 12]),
        rng.choice([*edge_values, *[round(rng.uniform(3, 9), 1)] * 12]),
        rng.choice(["Y", "N", "y", " N", "", None]),
    )
