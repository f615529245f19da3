"""DuckDB reference queries defining the expected results of the ``ingest`` plans."""

from eventlake.plans.common_sql import (
    FIRST_BATCH,
    RAW_PARTITION_COLUMNS,
    LATEST_LINES,
    REQUESTED_HOURS,
    SECOND_BATCH,
    curated,
    landed,
    parse_lines,
    raw_folder,
    record_columns,
)

_FILE_FOLDER = raw_folder(
    "year(file_date)", "month(file_date)", "day(file_date)", "file_hour"
)

ARCHIVE_MANIFEST = f"""
SELECT archive_date, hour, source_name,
    {raw_folder("year(archive_date)", "month(archive_date)", "day(archive_date)", "hour")}
        AS raw_folder,
    requests
FROM {REQUESTED_HOURS}
"""

LAND_REQUESTED_HOURS = f"""
SELECT {_FILE_FOLDER} AS folder, line
FROM {landed("archive_lines")}
WHERE file_name IN (SELECT source_name FROM {REQUESTED_HOURS})
"""

LAND_ALL_ARCHIVES = f"""
SELECT {_FILE_FOLDER} AS folder, count(*) AS line_count, sum(strlen(line))::BIGINT AS byte_count
FROM {landed(LATEST_LINES)}
GROUP BY ALL
"""

RAW_ZONE_HEALTH = f"""
SELECT file_name, 'ok' AS status, count(*) AS line_count,
    sum(strlen(line) + 1)::BIGINT AS byte_count, bool_or(starts_with(line, chr(65279))) AS has_mark,
    (file_name IN (SELECT file_name FROM archive_lines))::BIGINT
        + (file_name IN (SELECT file_name FROM refetched_lines))::BIGINT AS landings
FROM {landed(LATEST_LINES)}
GROUP BY file_name
"""

SYNC_DOWNLOADS = f"""
SELECT run, file_name, outcome, count(*) AS line_count
FROM (
    SELECT 1 AS run, file_name, 'landed' AS outcome FROM archive_lines
    UNION SELECT 2, file_name, 'landed' FROM refetched_lines
    UNION SELECT 3, file_name, 'unchanged' FROM archive_lines)
JOIN {landed(LATEST_LINES)} USING (file_name)
GROUP BY ALL
"""

SCAN_RAW_SLICES = f"""
WITH objects AS (SELECT * FROM {parse_lines(landed("archive_lines"))} WHERE doc IS NOT NULL),
sliced AS (
    SELECT 'hour' AS slice, * FROM objects WHERE file_date = '2024-01-01' AND file_hour = 0
    UNION ALL SELECT 'day', * FROM objects WHERE file_date = '2024-01-02'
    UNION ALL SELECT 'pattern', * FROM objects
    WHERE file_date BETWEEN '2024-01-01' AND '2024-01-31' AND file_hour BETWEEN 10 AND 19)
SELECT slice, {RAW_PARTITION_COLUMNS}, count(*) AS events,
    count(*) FILTER (event_type = 'PushEvent') AS pushes
FROM sliced
GROUP BY ALL
"""

CURATE_TO_PARQUET = f"SELECT {record_columns('BIGINT')} FROM {FIRST_BATCH}"

APPEND_SECOND_BATCH = f"""
SELECT year, month, day, hour, count(*) AS events, count(DISTINCT event_id) AS distinct_events,
    coalesce(sum(number_of_commits), 0)::BIGINT AS commits
FROM (SELECT * FROM {FIRST_BATCH} UNION ALL SELECT * FROM {SECOND_BATCH})
GROUP BY ALL
"""

LAKE_END_TO_END = f"""
SELECT CASE WHEN file_date = '2024-01-02' THEN 'table' ELSE 'parquet' END AS target,
    year, month, day, hour, count(*) AS events, count(DISTINCT user_id) AS users
FROM {curated(landed("archive_lines"))}
WHERE file_date = '2024-01-02' OR (file_date = '2024-01-01' AND file_hour <= 1)
GROUP BY ALL
"""

RESUME_BACKFILL = f"""
SELECT file_name, count(line_id) AS events, min(created_at) AS first_event,
    max(created_at) AS last_event
FROM (SELECT DISTINCT file_name FROM archive_lines) LEFT JOIN {FIRST_BATCH} USING (file_name)
GROUP BY ALL
"""

DEDUPLICATE_EVENTS = f"""
SELECT line_id, event_id, created_at, repository_name,
    CASE WHEN event_id IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY event_id) END AS copies
FROM {FIRST_BATCH}
QUALIFY event_id IS NULL OR line_id = min(line_id) OVER (PARTITION BY event_id)
"""

FLATTEN_NESTED_EVENTS = """
SELECT id, type, created_at, repo.id AS repo_id, repo.name AS repo_name, repo.url AS repo_url,
    actor.id AS actor_id, actor.login AS actor_login, actor.url AS actor_url,
    actor.avatar_url AS actor_avatar_url,
    org.id AS org_id, org.login AS org_login, org.url AS org_url, org.avatar_url AS org_avatar_url,
    payload.push_id AS payload_push_id, payload.size AS payload_size,
    payload.distinct_size AS payload_distinct_size, payload.ref AS payload_ref,
    payload.action AS payload_action, payload.number AS payload_number,
    payload.pull_request.merged AS payload_pull_request_merged,
    payload.pull_request.additions AS payload_pull_request_additions,
    payload.pull_request.deletions AS payload_pull_request_deletions,
    payload.pull_request.changed_files AS payload_pull_request_changed_files,
    payload.pull_request.base.repo.language AS payload_pull_request_base_repo_language,
    payload.pull_request.head.repo.language AS payload_pull_request_head_repo_language,
    payload.forkee.id AS payload_forkee_id, payload.forkee.full_name AS payload_forkee_full_name,
    make_timestamp(epoch_us(archive_hour)) AS archive_hour
FROM event_history
"""
