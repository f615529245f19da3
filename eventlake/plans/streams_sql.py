"""Reference SQL for ``streams``: results must match a single batch query over all events."""

from eventlake.plans.common_sql import (
    CURATED_HISTORY,
    EVENT_HOUR,
    FIRST_BATCH,
    SECOND_BATCH,
    curated,
    landed,
    record_columns,
)

STREAM_CURATE_EVENTS = f"SELECT {record_columns('BIGINT')} FROM {FIRST_BATCH}"

_OLDEST_LINES = """(
    FROM archive_lines UNION ALL
    FROM refetched_lines WHERE file_name NOT IN (SELECT file_name FROM archive_lines))"""

STREAM_LANDED_ARCHIVES = (
    f"SELECT {record_columns('BIGINT')} FROM {curated(landed(_OLDEST_LINES))}"
)

STREAM_DEDUPLICATE_EVENTS = f"""
SELECT DISTINCT event_id, event_type, created_at
FROM (FROM {FIRST_BATCH} UNION ALL FROM {SECOND_BATCH})
WHERE event_id IS NOT NULL AND created_at IS NOT NULL
"""

STREAM_STAR_SURGES = f"""
SELECT window_start, repository_id, count(DISTINCT user_id) AS stars
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, created_at) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM {FIRST_BATCH}
    WHERE event_type = 'WatchEvent' AND repository_id IS NOT NULL AND created_at IS NOT NULL)
GROUP BY ALL
HAVING stars >= 5
"""

STREAM_PUSH_SESSIONS = f"""
WITH marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY repository_id ORDER BY ts) AS pause FROM {FIRST_BATCH}
    WHERE event_type = 'PushEvent' AND repository_id IS NOT NULL AND created_at IS NOT NULL)
SELECT repository_id, min(created_at) AS first_push, max(created_at) AS last_push,
    count(*) AS pushes, coalesce(sum(number_of_commits), 0)::BIGINT AS commits
FROM (
    SELECT *, count(*) FILTER (pause > 900) OVER (PARTITION BY repository_id ORDER BY ts) AS session
    FROM marked)
GROUP BY repository_id, session
"""

STREAM_HOURLY_COUNTS = f"""
SELECT event_hour, event_type, count(*) FILTER (NOT is_late) AS events,
    count(*) FILTER (is_late) AS late_events
FROM (
    SELECT *, {EVENT_HOUR} AS event_hour, archive_hour > event_hour + INTERVAL 2 HOURS AS is_late
    FROM {CURATED_HISTORY} WHERE created_at IS NOT NULL)
GROUP BY ALL
"""

STREAM_STAR_TO_FORK = f"""
SELECT DISTINCT user_id, repository_id, star.created_at AS starred_at, fork.created_at AS forked_at
FROM {CURATED_HISTORY} star JOIN {CURATED_HISTORY} fork USING (user_id, repository_id)
WHERE star.event_type = 'WatchEvent' AND fork.event_type = 'ForkEvent'
    AND fork.created_at BETWEEN star.created_at AND star.created_at + INTERVAL 1 HOUR
"""

STREAM_REPOSITORY_TOTALS = f"""
SELECT repository_id,
    first(repository_name ORDER BY created_at DESC, repository_name DESC)
        FILTER (repository_name IS NOT NULL) AS repository_name,
    count(*) FILTER (event_type = 'PushEvent') AS pushes,
    count(*) FILTER (event_type = 'ForkEvent') AS forks,
    count(*) FILTER (event_type = 'PublicEvent') AS made_public,
    count(*) FILTER (event_type = 'WatchEvent') AS stars,
    count(*) FILTER (event_type = 'PullRequestEvent') AS pull_request_events,
    max(created_at) AS last_event
FROM {CURATED_HISTORY}
WHERE repository_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY repository_id
"""

STREAM_OPEN_PULL_REQUESTS = f"""
SELECT repository_id, number, created_at AS open_since
FROM {CURATED_HISTORY}
WHERE event_type = 'PullRequestEvent' AND action IN ('opened', 'closed', 'reopened')
    AND repository_id IS NOT NULL AND number IS NOT NULL AND created_at IS NOT NULL
QUALIFY action <> 'closed' AND 1 = row_number() OVER (
    PARTITION BY repository_id, number ORDER BY created_at DESC, action = 'closed' DESC)
"""
