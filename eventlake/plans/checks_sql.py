"""DuckDB reference queries defining the expected results of the ``checks`` plans."""

from eventlake.plans.common_sql import (
    EVENT_HOUR,
    FIRST_BATCH,
    HISTORY,
    IS_CURATED,
    REQUESTED_HOURS,
    SECOND_BATCH,
    json_integer,
    landed,
    parse_lines,
)

_IS_MISTYPED = {
    path: f"(json_type(doc, '$.{path}') <> 'NULL' AND {json_integer(path)} IS NULL)"
    for path in (
        "repo.id",
        "actor.id",
        "org.id",
        "payload.push_id",
        "payload.distinct_size",
    )
}
_HAS_MISTYPED_NUMBER = " OR ".join(_IS_MISTYPED.values())

QUARANTINE_BAD_LINES = f"""
SELECT line_id, file_name, line,
    CASE WHEN regexp_full_match(line, '[ \\t]*') THEN 'blank'
        WHEN doc IS NULL THEN 'malformed'
        WHEN event_id IS NULL THEN 'no_id'
        WHEN event_type IS NULL THEN 'no_type'
        WHEN created_at IS NULL THEN 'bad_time'
        WHEN {_HAS_MISTYPED_NUMBER} THEN 'bad_number' END AS reason
FROM {parse_lines("archive_lines")}
WHERE reason IS NOT NULL
"""

RESCUE_MISTYPED_VALUES = " UNION ALL ".join(
    f"""SELECT line_id, file_name, '{path}' AS field, doc ->> '$.{path}' AS written
    FROM {parse_lines("archive_lines")} WHERE {is_mistyped}"""
    for path, is_mistyped in _IS_MISTYPED.items()
)

RECONCILE_RAW_TO_CURATED = f"""
SELECT file_name, count(*) AS line_count,
    count(*) FILTER (doc IS NULL) AS unreadable,
    count(*) FILTER (doc IS NOT NULL AND ({IS_CURATED}) IS NOT TRUE) AS filtered_out,
    count(*) FILTER ({IS_CURATED}) AS loaded,
    count(*) FILTER ({IS_CURATED} AND created_at IS NULL) AS no_time,
    count(*) FILTER ({IS_CURATED} AND strftime(created_at, '%Y-%m-%d-%-H.json.gz') <> file_name)
        AS other_hour
FROM {parse_lines("archive_lines")}
GROUP BY file_name
"""

ARCHIVE_GAP_REPORT = f"""
WITH missing AS (
    SELECT archive_date + to_hours(hour) AS start FROM {REQUESTED_HOURS}
    WHERE source_name NOT IN (
        SELECT file_name FROM archive_lines UNION SELECT file_name FROM refetched_lines))
SELECT min(start) AS first_hour, max(start) AS last_hour, count(*) AS hours
FROM (SELECT start, start - to_hours(row_number() OVER (ORDER BY start)) AS run FROM missing)
GROUP BY run
"""

BROKEN_OFF_ARCHIVES = f"""
WITH own AS (
    SELECT archive_hour, count(*) FILTER ({EVENT_HOUR} = archive_hour) AS events,
        max(created_at) FILTER ({EVENT_HOUR} = archive_hour) AS last_event
    FROM (
        SELECT *, file_date + to_hours(file_hour) AS archive_hour
        FROM {parse_lines(landed("archive_lines"))})
    GROUP BY archive_hour)
SELECT * EXCLUDE (covered), events * (3600 - covered) / covered AS missing,
    coalesce(missing >= 20, true) AS breaks_off
FROM (SELECT *, date_diff('second', archive_hour, last_event) + 1 AS covered FROM own)
"""


def _sorted_lines(relation: str) -> str:
    return f"""(
    SELECT file_date + to_hours(file_hour) AS archive_hour, list(line ORDER BY line) AS lines
    FROM {landed(relation)} GROUP BY ALL)"""


AUDIT_LANDING = f"""
SELECT archive_hour, len(new.lines) AS downloaded_lines,
    coalesce(len(old.lines), 0) AS landed_lines,
    CASE WHEN old.lines IS NULL THEN 'absent' WHEN old.lines = new.lines THEN 'current'
        ELSE 'differs' END AS status
FROM {_sorted_lines("refetched_lines")} new
LEFT JOIN {_sorted_lines("archive_lines")} old USING (archive_hour)
"""

LATE_ARRIVAL_REPORT = f"""
SELECT *, events / sum(events) OVER (PARTITION BY archive_date) AS share
FROM (
    SELECT archive_hour::DATE AS archive_date,
        date_diff('hour', {EVENT_HOUR}, date_trunc('hour', archive_hour)) AS hours_late,
        count(*) AS events
    FROM {HISTORY}
    GROUP BY ALL)
"""

OVERWRITE_LOSS_PREVIEW = f"""
WITH old AS (SELECT event_id, {EVENT_HOUR} AS event_hour FROM {FIRST_BATCH}),
new AS (SELECT event_id, {EVENT_HOUR} AS event_hour FROM {SECOND_BATCH}),
marked AS (
    SELECT *, false AS incoming, EXISTS (FROM new WHERE new.event_id = old.event_id) AS in_both
    FROM old
    UNION ALL SELECT *, true, EXISTS (FROM old WHERE old.event_id = new.event_id) FROM new)
SELECT event_hour, count(*) FILTER (NOT incoming) AS existing_rows,
    count(*) FILTER (incoming) AS incoming_rows,
    count(DISTINCT event_id) FILTER (NOT incoming AND NOT in_both) AS lost_events,
    count(DISTINCT event_id) FILTER (incoming AND NOT in_both) AS new_events
FROM marked
GROUP BY event_hour
HAVING incoming_rows > 0
"""


def _latest_versions(relation: str, other_relation: str) -> str:
    return f"""(
    SELECT file_name, event_id,
        [event_type, written_time, repository_name, number_of_commits::VARCHAR] AS content
    FROM {parse_lines(relation)}
    WHERE event_id IS NOT NULL AND file_name IN (SELECT file_name FROM {other_relation})
    QUALIFY line_id = max(line_id) OVER (PARTITION BY file_name, event_id))"""


REDELIVERY_DIFF = f"""
SELECT file_name, event_id,
    CASE WHEN old.content IS NULL THEN 'added'
        WHEN new.content IS NULL THEN 'removed'
        ELSE 'changed' END AS change
FROM {_latest_versions("archive_lines", "refetched_lines")} old
FULL JOIN {_latest_versions("refetched_lines", "archive_lines")} new USING (file_name, event_id)
WHERE old.content IS DISTINCT FROM new.content
"""


def _json_values(relation: str) -> str:
    return f"""(
    SELECT line_id, regexp_replace(fullkey[3:], '\\[\\d+\\]', '[]', 'g') AS path,
        CASE type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'list' WHEN 'VARCHAR' THEN 'text'
            WHEN 'DOUBLE' THEN 'fraction' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            ELSE 'integer' END AS kind
    FROM (SELECT line_id, doc FROM {parse_lines(relation)} WHERE doc IS NOT NULL), json_tree(doc)
    WHERE fullkey <> '$')"""


INFER_EVENT_SCHEMA = f"""
WITH found AS (SELECT DISTINCT replace(path, '"', '') AS path, kind
    FROM {_json_values("archive_lines")}),
paths AS (
    SELECT path, coalesce(list(kind ORDER BY kind) FILTER (kind <> 'null'), []) AS kinds
    FROM (FROM found UNION SELECT path || '[]', 'null' FROM found WHERE kind = 'list')
    GROUP BY path),
leaves AS (FROM paths WHERE kinds <> ['object'] AND kinds <> ['list'])
SELECT path,
    CASE WHEN kinds = ['integer'] THEN 'bigint'
        WHEN kinds = ['fraction'] OR kinds = ['fraction', 'integer'] THEN 'double'
        WHEN kinds = ['boolean'] THEN 'boolean'
        ELSE 'string' END AS data_type
FROM leaves
WHERE NOT EXISTS (
    FROM leaves above
    WHERE starts_with(leaves.path, above.path || '.')
        OR starts_with(leaves.path, above.path || '['))
"""

SCHEMA_DRIFT_REPORT = f"""
SELECT replace(path, '"', '') AS path, kind,
    count(DISTINCT line_id) FILTER (batch = 1) AS first_lines,
    count(DISTINCT line_id) FILTER (batch = 2) AS second_lines,
    CASE WHEN first_lines = 0 THEN 'new' WHEN second_lines = 0 THEN 'gone' ELSE 'both' END AS status
FROM (
    SELECT *, 1 AS batch FROM {_json_values("archive_lines")}
    UNION ALL SELECT *, 2 FROM {_json_values("refetched_lines")})
GROUP BY 1, 2
"""

PROFILE_EVENT_FIELDS = "\nUNION ALL ".join(
    f"""SELECT type AS event_type, '{path}' AS field, count(*) AS row_count,
    count(*) - count({path}) AS null_count, count(DISTINCT {path}) AS distinct_count
    FROM event_history GROUP BY type"""
    for path in (
        "id",
        "created_at",
        "repo.id",
        "repo.name",
        "actor.id",
        "org.id",
        "payload.push_id",
        "payload.distinct_size",
        "payload.pull_request.base.repo.language",
    )
)
