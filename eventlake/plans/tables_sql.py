"""Reference SQL defining the expected results of the plans in ``tables``."""

from eventlake.plans.common_sql import (
    CURATED_HISTORY,
    EVENT_DATE,
    EVENT_HOUR,
    FIRST_BATCH,
    LATEST_LINES,
    PUSH_COMMITS,
    RELOADED,
    SECOND_BATCH,
    TRIP_COLUMNS,
    curated,
    json_integer,
    landed,
    parse_lines,
    record_columns,
)

CURATE_TO_TABLE = f"SELECT {record_columns('VARCHAR')} FROM {FIRST_BATCH}"

RELOAD_TABLE_PARTITIONS = f"""
SELECT event_id, event_type, created_at, repository_name, number_of_commits FROM {RELOADED}
"""

EVOLVE_TABLE_SCHEMA = f"""
SELECT {EVENT_HOUR} AS event_hour,
    CASE WHEN is_second THEN doc ->> '$.origin.channel' END AS origin_channel,
    count(*) AS events,
    sum(CASE WHEN is_second THEN {json_integer("origin.retries")} END)::BIGINT AS retries
FROM {RELOADED}
GROUP BY ALL
"""

LOAD_NESTED_EVENTS = f"""
SELECT event_id, event_type, repository_id, doc ->> '$.payload.action' AS action,
    doc ->> '$.origin.channel' AS origin_channel
FROM {parse_lines("(FROM archive_lines UNION ALL FROM refetched_lines)")}
WHERE event_id IS NOT NULL
"""

REPLACE_TABLE_LAYOUT = f"""
SELECT event_type, {EVENT_DATE} AS event_date, count(*) AS events,
    count(DISTINCT repository_id) AS repositories
FROM {FIRST_BATCH}
GROUP BY ALL
"""

UPSERT_EVENTS = f"""
SELECT event_id, event_type, created_at, repository_name, number_of_commits, batch
FROM (SELECT *, 1 AS batch FROM {FIRST_BATCH} UNION ALL SELECT *, 2 FROM {SECOND_BATCH})
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch DESC, line_id DESC) = 1
"""

REPAIR_CURATED_FROM_RAW = f"""
WITH raw AS (SELECT {record_columns("BIGINT")} FROM {curated(LATEST_LINES)}),
signed AS (
    SELECT unnest(['parquet', 'table']) AS target, *, 1 AS sign FROM raw
    UNION ALL SELECT 'parquet', {record_columns("BIGINT")}, -1 FROM {FIRST_BATCH}
    UNION ALL SELECT 'parquet', {record_columns("BIGINT")}, -1 FROM {SECOND_BATCH}
    UNION ALL SELECT 'table', {record_columns("BIGINT")}, -1 FROM {RELOADED}),
records AS (
    SELECT * EXCLUDE (sign), sum(sign) AS lacking, count_if(sign = 1) AS copies
    FROM signed GROUP BY ALL)
SELECT target, {EVENT_HOUR} AS event_hour, sum(greatest(lacking, 0))::BIGINT AS restored,
    sum(greatest(-lacking, 0))::BIGINT AS removed, sum(copies)::BIGINT AS events
FROM records
GROUP BY ALL
HAVING restored + removed > 0
"""

RELOAD_ARCHIVES = f"""
SELECT event_id, event_type, created_at, repository_name, number_of_commits,
    file_date + to_hours(file_hour) AS archive_hour
FROM {curated(landed(LATEST_LINES))}
"""

FOLLOW_RAW_ZONE = RELOAD_ARCHIVES

ROLLBACK_BAD_LOAD = f"""
SELECT version, {EVENT_HOUR} AS event_hour, count(*) AS events
FROM (
    SELECT unnest([1, 3]) AS version, created_at FROM {FIRST_BATCH}
    UNION ALL SELECT 2, created_at FROM {RELOADED})
GROUP BY ALL
"""

_OLD_RECORDS = f"SELECT {record_columns('VARCHAR')} FROM {FIRST_BATCH}"
_NEW_RECORDS = f"SELECT {record_columns('VARCHAR')} FROM {RELOADED}"

TABLE_CHANGE_FEED = f"""
SELECT *, count(*) AS copies
FROM (
    SELECT *, 'inserted' AS change FROM ({_NEW_RECORDS} EXCEPT ALL {_OLD_RECORDS})
    UNION ALL SELECT *, 'deleted' FROM ({_OLD_RECORDS} EXCEPT ALL {_NEW_RECORDS}))
GROUP BY ALL
"""

VERSION_STORAGE = f"""
SELECT {EVENT_HOUR} AS event_hour, state, count(*) AS events
FROM (
    SELECT 'current' AS state, created_at FROM {RELOADED}
    UNION ALL SELECT 'kept', created_at FROM {SECOND_BATCH}
    UNION ALL SELECT 'reclaimable', created_at FROM {FIRST_BATCH} old
    WHERE EXISTS (
        SELECT 1 FROM {SECOND_BATCH} new
        WHERE date_trunc('hour', new.created_at)
            IS NOT DISTINCT FROM date_trunc('hour', old.created_at)))
GROUP BY ALL
"""

REATTACH_WAREHOUSE_TABLE = f"""
SELECT {EVENT_DATE} AS event_date, event_type, count(*) AS events,
    epoch(max(created_at))::BIGINT AS last_ts
FROM {CURATED_HISTORY}
GROUP BY ALL
"""

EXPIRE_OLD_PARTITIONS = f"""
SELECT {EVENT_DATE} AS event_date, count(*) AS events_before,
    count(*) FILTER (created_at IS NULL OR created_at >= '2023-12-04 06:00:00') AS events_after
FROM {CURATED_HISTORY}
GROUP BY ALL
"""

PURGE_BOT_EVENTS = f"""
SELECT {EVENT_DATE} AS event_date, event_type,
    count(*) FILTER (ends_with(user_name, '[bot]')) AS deleted,
    count(*) - deleted AS remaining
FROM {CURATED_HISTORY}
GROUP BY event_date, event_type
"""

MIGRATE_PARQUET_TO_TABLE = f"""
SELECT event_id, event_type, repository_id::VARCHAR AS repository_id, user_id::VARCHAR AS user_id,
    org_id::VARCHAR AS org_id, push_id::VARCHAR AS push_id, epoch(created_at)::BIGINT AS ts
FROM {CURATED_HISTORY}
"""

REFRESH_DAILY_SUMMARY = f"""
SELECT {EVENT_DATE} AS event_date, repository_id, count(*) AS events,
    count(DISTINCT user_id) AS users, coalesce(sum(number_of_commits), 0)::BIGINT AS commits
FROM {CURATED_HISTORY}
WHERE repository_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
"""

EXTRACT_PUSH_COMMITS = f"SELECT * FROM {PUSH_COMMITS}"

SEED_TRIPS_TABLE = f"SELECT {TRIP_COLUMNS} FROM trips"

UPSERT_TRIPS = f"""
WITH newest AS (
    SELECT * FROM trip_corrections WHERE trip_id IS NOT NULL
    QUALIFY correction_id = max(correction_id) OVER (PARTITION BY trip_id))
SELECT {TRIP_COLUMNS}, NULL::DOUBLE AS tip_amount FROM trips ANTI JOIN newest USING (trip_id)
UNION ALL SELECT {TRIP_COLUMNS}, tip_amount FROM newest WHERE voided IS NOT TRUE
"""
