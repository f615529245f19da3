"""Reference SQL for the expected results of ``steps``."""

from eventlake.plans.common_sql import (
    CALENDAR_COLUMNS,
    CURATED_HISTORY,
    RAW_PARTITION_COLUMNS,
    HISTORY,
    TRIP_COLUMNS,
    landed,
    split_lines,
    parse_lines,
    utc_time,
    vowels,
)

_EVENT_TIME_PARTS = f"(SELECT event_id, {CALENDAR_COLUMNS} FROM {HISTORY})"
_TRIPS = f"SELECT {TRIP_COLUMNS} FROM trips"
_CORRECTIONS = f"SELECT {TRIP_COLUMNS} FROM trip_corrections"

HOUR_RANGE = f"""
SELECT day::DATE AS archive_date, unnest(range(24))::INTEGER AS hour, repositories
FROM (
    SELECT day, count(*) AS repositories FROM (
        SELECT unnest(generate_series(
            min(archive_hour)::DATE, max(archive_hour)::DATE, INTERVAL 1 DAY)) AS day
        FROM {HISTORY} WHERE repository_id IS NOT NULL GROUP BY repository_id)
    GROUP BY day)
"""

LAND_RAW = f"SELECT line, {RAW_PARTITION_COLUMNS} FROM {landed('archive_lines')}"

JSON_SCAN = f"""
SELECT event_id, event_type, created_at, repository_name, user_name
FROM {parse_lines("archive_lines")}
WHERE event_id IS NOT NULL
"""

JSON_SCAN_SLICE = f"""
SELECT event_id, event_type, {RAW_PARTITION_COLUMNS}
FROM {parse_lines(landed("archive_lines"))}
WHERE doc IS NOT NULL AND file_hour >= 12
"""

JSON_SCAN_PERMISSIVE = f"""
SELECT line_id, doc IS NOT NULL AS is_object, event_id, repository_id, user_id
FROM {parse_lines("archive_lines")}
"""

PROJECT_RENAME = f"SELECT event_id, event_type FROM {HISTORY}"

FLATTEN_STRUCTS = f"""
SELECT event_id, repository_id, repository_name, repository_url, user_id, user_name, user_url,
    user_avatar_url, org_id, org_name, org_url, org_avatar_url
FROM {HISTORY}
"""

EXTRACT_PAYLOAD = (
    f"SELECT event_id, push_id, number_of_commits, language FROM {HISTORY}"
)

FILTER_EVENT_TYPES = f"SELECT event_id, event_type FROM {CURATED_HISTORY}"

PARSE_TIMESTAMP = f"""
SELECT written, {utc_time("written")} AS created_at
FROM (SELECT created_at AS written FROM event_history)
"""

DATE_PARTS = f"SELECT event_id, year, month, day FROM {_EVENT_TIME_PARTS}"

TIME_PARTS = f"SELECT event_id, hour, minute, second FROM {_EVENT_TIME_PARTS}"

EPOCH_SECONDS = f"SELECT event_id, ts FROM {_EVENT_TIME_PARTS}"

CAST_IDS = f"""
SELECT event_id, repository_id::VARCHAR AS repository_id, user_id::VARCHAR AS user_id,
    org_id::VARCHAR AS org_id, push_id::VARCHAR AS push_id
FROM {HISTORY}
"""

PARQUET_WRITE_PARTITIONED = _TRIPS

PARQUET_APPEND = f"{_TRIPS} UNION ALL {_CORRECTIONS}"

ROWS_TO_FRAME = _CORRECTIONS

TABLE_CREATE = _TRIPS

TABLE_CREATE_PARTITIONED = (
    "SELECT vendor_id, count(*) AS trips FROM trips GROUP BY vendor_id"
)

TABLE_SCAN = "SELECT vendor_id, trip_id FROM trips"

TABLE_NAMESPACE = _TRIPS

TABLE_REPLACE = "SELECT * FROM trip_corrections"

TABLE_OVERWRITE_PARTITIONS = f"""
{_TRIPS} WHERE NOT EXISTS (
    FROM trip_corrections new WHERE new.vendor_id IS NOT DISTINCT FROM trips.vendor_id)
UNION ALL {_CORRECTIONS}
"""

TABLE_MERGE_SCHEMA = f"""
SELECT {TRIP_COLUMNS}, NULL::DOUBLE AS tip_amount FROM trips
UNION ALL SELECT {TRIP_COLUMNS}, tip_amount FROM trip_corrections
"""

TEXT_LINES = f"""
SELECT doc_id, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line
FROM (SELECT doc_id, {split_lines("text")} AS lines FROM documents)
"""

VOWEL_COUNT = f"SELECT doc_id, {vowels('text')} AS vowels FROM documents"

GLOBAL_SUM = (
    f"SELECT coalesce(sum(number_of_commits), 0)::BIGINT AS commits FROM {HISTORY}"
)
