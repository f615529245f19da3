"""Reference SQL for the expected results of ``reports``, written for clarity over performance."""

from eventlake.plans.common_sql import CURATED_HISTORY, EVENT_DATE, EVENT_HOUR, HISTORY

_WEEK = "date_trunc('week', created_at)::DATE"
_USER_EVENTS = f"(FROM {HISTORY} WHERE user_id IS NOT NULL AND created_at IS NOT NULL)"
_REPOSITORY_EVENTS = (
    f"(FROM {HISTORY} WHERE repository_id IS NOT NULL AND created_at IS NOT NULL)"
)
_USER_REPOSITORY_EVENTS = (
    f"(FROM {HISTORY} WHERE user_id IS NOT NULL AND repository_id IS NOT NULL)"
)
_STARS = f"(SELECT DISTINCT user_id, repository_id FROM {_USER_REPOSITORY_EVENTS} WHERE event_type = 'WatchEvent')"
_DAILY_STARS = f"""(
    SELECT {EVENT_DATE} AS event_date, repository_id, max(repository_name) AS repository_name,
        count(DISTINCT user_id) AS stars
    FROM {_USER_REPOSITORY_EVENTS}
    WHERE event_type = 'WatchEvent' AND created_at IS NOT NULL
    GROUP BY ALL)"""

HOURLY_ACTIVITY = f"""
SELECT {EVENT_HOUR} AS event_hour, event_type, count(*) AS events,
    count(DISTINCT user_id) AS users, count(DISTINCT repository_id) AS repositories,
    coalesce(sum(number_of_commits), 0)::BIGINT AS commits
FROM {CURATED_HISTORY}
WHERE created_at IS NOT NULL
GROUP BY ALL
"""

HOURLY_VOLUME_ANOMALIES = f"""
WITH timed AS (SELECT {EVENT_HOUR} AS event_hour, 1 AS one FROM {HISTORY}),
hours AS (
    SELECT unnest(generate_series(min(event_hour), max(event_hour), INTERVAL 1 HOUR)) AS event_hour
    FROM timed),
counted AS (
    SELECT event_hour, count(one) AS events FROM hours LEFT JOIN timed USING (event_hour)
    GROUP BY ALL),
centred AS (SELECT *, median(events) OVER (PARTITION BY hour(event_hour)) AS typical FROM counted)
SELECT *, abs(events - typical) > 5 * greatest(spread, 1) AS is_anomaly
FROM (
    SELECT *, median(abs(events - typical)) OVER (PARTITION BY hour(event_hour)) AS spread
    FROM centred)
"""

ORGANIZATION_ROLLUP = f"""
SELECT CASE grouping(org_id, repository_id)
        WHEN 0 THEN 'repository' WHEN 1 THEN 'organization' ELSE 'total' END AS level,
    org_id, repository_id, count(*) AS events, count(DISTINCT user_id) AS users,
    coalesce(sum(number_of_commits), 0)::BIGINT AS commits
FROM {CURATED_HISTORY}
WHERE org_id IS NOT NULL
GROUP BY ROLLUP (org_id, repository_id)
"""

LANGUAGE_SHARE_BY_WEEK = f"""
SELECT *, pull_requests / sum(pull_requests) OVER (PARTITION BY week_start) AS share
FROM (
    SELECT {_WEEK} AS week_start, language, count(DISTINCT (repository_id, number)) AS pull_requests
    FROM {_REPOSITORY_EVENTS}
    WHERE event_type = 'PullRequestEvent' AND number IS NOT NULL
    GROUP BY ALL)
"""

USER_DIMENSION = f"""
SELECT user_id,
    first(user_name ORDER BY created_at DESC, user_name DESC) FILTER (user_name IS NOT NULL)
        AS user_name,
    count(DISTINCT user_name) AS names, min(created_at) AS first_seen, max(created_at) AS last_seen
FROM {_USER_EVENTS}
GROUP BY user_id
"""

ROLLING_ACTIVE_USERS = f"""
WITH active AS (
    SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM (SELECT DISTINCT user_id, {EVENT_DATE} AS day FROM {_USER_EVENTS}))
SELECT event_date, count(*) FILTER (day = event_date) AS daily_users,
    count(DISTINCT user_id) AS weekly_users,
    count(*) FILTER (day = event_date AND day = first_day) AS new_users
FROM (SELECT DISTINCT day AS event_date FROM active)
JOIN active ON day BETWEEN event_date - 6 AND event_date
GROUP BY event_date
"""

WEEKLY_RETENTION = f"""
WITH active AS (SELECT DISTINCT user_id, {_WEEK} AS week FROM {_USER_EVENTS}),
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS size
    FROM (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id))
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, count(*) AS users,
    count(*) / min(size) AS retention
FROM active JOIN cohorts USING (user_id)
GROUP BY ALL
"""

USER_SESSIONS = f"""
WITH marked AS (
    SELECT *, epoch(created_at) - lag(epoch(created_at))
        OVER (PARTITION BY user_id ORDER BY created_at) AS pause
    FROM {_USER_EVENTS})
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end,
    count(*) AS events, count(DISTINCT repository_id) AS repositories
FROM (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY created_at)
        AS session
    FROM marked)
GROUP BY user_id, session
"""

BURST_ACCOUNTS = f"""
SELECT user_id, events AS peak_events, created_at AS peak_start
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY created_at
        RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECONDS FOLLOWING) AS events
    FROM (SELECT DISTINCT event_id, user_id, created_at FROM {_USER_EVENTS}))
WHERE events >= 20
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY events DESC, created_at) = 1
"""

REPOSITORY_NAME_HISTORY = f"""
WITH named AS (
    SELECT repository_id, created_at, max(repository_name) AS repository_name
    FROM {_REPOSITORY_EVENTS} WHERE repository_name IS NOT NULL GROUP BY ALL),
renames AS (
    FROM named
    QUALIFY repository_name IS DISTINCT FROM
        lag(repository_name) OVER (PARTITION BY repository_id ORDER BY created_at))
SELECT repository_id, (row_number() OVER in_order)::INTEGER AS version, repository_name,
    created_at AS valid_from, lead(created_at) OVER in_order AS valid_to
FROM renames
WINDOW in_order AS (PARTITION BY repository_id ORDER BY created_at)
"""

PUSHES_WITH_LANGUAGE = f"""
WITH seen AS (
    SELECT repository_id, created_at, max(language) AS language FROM {_REPOSITORY_EVENTS}
    WHERE event_type = 'PullRequestEvent' AND language IS NOT NULL GROUP BY ALL)
SELECT event_id, pushes.repository_id, pushes.created_at, seen.language
FROM (FROM {_REPOSITORY_EVENTS} WHERE event_type = 'PushEvent') pushes
ASOF LEFT JOIN seen
    ON pushes.repository_id = seen.repository_id AND pushes.created_at >= seen.created_at
"""

PULL_REQUEST_LIFECYCLE = f"""
SELECT repository_id, number,
    CASE WHEN merged_at IS NOT NULL THEN 'merged'
        WHEN last_closed IS NOT NULL AND (last_opened > last_closed) IS NOT TRUE THEN 'closed'
        ELSE 'open' END AS state,
    opened_at, merged_at,
    CASE WHEN merged_at >= opened_at THEN date_diff('second', opened_at, merged_at) END
        AS seconds_to_merge
FROM (
    SELECT repository_id, number, min(created_at) FILTER (action = 'opened') AS opened_at,
        min(created_at) FILTER (action = 'closed' AND merged) AS merged_at,
        max(created_at) FILTER (action = 'closed') AS last_closed,
        max(created_at) FILTER (action <> 'closed') AS last_opened
    FROM {_REPOSITORY_EVENTS}
    WHERE event_type = 'PullRequestEvent' AND number IS NOT NULL
        AND action IN ('opened', 'closed', 'reopened')
    GROUP BY ALL)
"""

COMMIT_CONCENTRATION = f"""
WITH per_user AS (
    SELECT repository_id, user_id, sum(number_of_commits) AS own FROM {_USER_REPOSITORY_EVENTS}
    WHERE event_type = 'PushEvent' AND number_of_commits > 0 GROUP BY ALL)
SELECT repository_id, sum(own)::BIGINT AS commits, count(*) AS contributors,
    max(own) / sum(own) AS top_share, count(*) FILTER (5 * ahead < 4 * overall) AS core_contributors
FROM (
    SELECT *, sum(own) OVER (PARTITION BY repository_id) AS overall,
        sum(own) OVER (PARTITION BY repository_id ORDER BY own DESC, user_id) - own AS ahead
    FROM per_user)
GROUP BY repository_id
"""

TOP_STARRED_REPOSITORIES = f"""
SELECT event_date,
    (row_number() OVER (PARTITION BY event_date ORDER BY stars DESC, repository_id))::INTEGER
        AS place,
    repository_id, repository_name, stars
FROM {_DAILY_STARS}
QUALIFY place <= 10
"""

TRENDING_REPOSITORIES = f"""
WITH daily AS {_DAILY_STARS}
SELECT *, stars / (1 + prior_stars / 7) AS lift
FROM (
    SELECT event_date, repository_id, stars, (
        SELECT coalesce(sum(stars), 0)::BIGINT FROM daily earlier
        WHERE earlier.repository_id = daily.repository_id
            AND daily.event_date - earlier.event_date BETWEEN 1 AND 7) AS prior_stars
    FROM daily)
WHERE stars >= 5 AND 7 * stars > 3 * prior_stars
"""

STAR_FORK_PULL_FUNNEL = f"""
WITH acts AS (FROM {_USER_REPOSITORY_EVENTS} WHERE created_at IS NOT NULL),
starred AS (
    SELECT user_id, repository_id, min(created_at) AS since FROM acts
    WHERE event_type = 'WatchEvent' GROUP BY ALL),
forked AS (
    SELECT user_id, repository_id, min(created_at) AS since
    FROM acts JOIN starred USING (user_id, repository_id)
    WHERE event_type = 'ForkEvent' AND created_at >= starred.since GROUP BY ALL),
contributed AS (
    SELECT DISTINCT user_id, repository_id FROM acts JOIN forked USING (user_id, repository_id)
    WHERE event_type = 'PullRequestEvent' AND action = 'opened' AND created_at >= since)
SELECT repository_id, count(*) AS starred, count(forked.user_id) AS forked,
    count(contributed.user_id) AS contributed
FROM starred
LEFT JOIN forked USING (user_id, repository_id)
LEFT JOIN contributed USING (user_id, repository_id)
GROUP BY repository_id
"""

CO_STARRED_REPOSITORIES = f"""
WITH stars AS (SELECT *, count(*) OVER (PARTITION BY repository_id) AS size FROM {_STARS}),
pairs AS (
    SELECT a.repository_id, b.repository_id AS other_id, count(*) AS shared,
        count(*) / (min(a.size) + min(b.size) - count(*)) AS similarity
    FROM stars a JOIN stars b ON a.user_id = b.user_id AND a.repository_id <> b.repository_id
    GROUP BY ALL HAVING shared >= 2)
SELECT repository_id,
    (row_number() OVER (PARTITION BY repository_id ORDER BY similarity DESC, other_id))::INTEGER
        AS place,
    other_id, shared, similarity
FROM pairs
QUALIFY place <= 5
"""

APPROX_SIMILAR_STARGAZERS = f"""
WITH stars AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM {_STARS} QUALIFY size >= 5)
SELECT a.user_id, b.user_id AS other_id,
    count(*) / (min(a.size) + min(b.size) - count(*)) AS similarity
FROM stars a JOIN stars b ON a.repository_id = b.repository_id AND a.user_id < b.user_id
GROUP BY ALL
HAVING similarity >= 0.5
"""

FORK_LINEAGE = f"""
WITH RECURSIVE parents AS (
    SELECT fork_id, min(repository_id) AS parent_id FROM {HISTORY}
    WHERE event_type = 'ForkEvent' AND fork_id <> repository_id GROUP BY fork_id),
descents AS (
    SELECT fork_id, parent_id AS root_id, 1 AS depth FROM parents
    WHERE parent_id NOT IN (SELECT fork_id FROM parents)
    UNION ALL
    SELECT parents.fork_id, root_id, depth + 1
    FROM descents JOIN parents ON parents.parent_id = descents.fork_id)
SELECT fork_id, parent_id, root_id, depth FROM parents LEFT JOIN descents USING (fork_id)
"""

TRIP_VENDOR_STATS = """
SELECT vendor_id, count(*) AS trips, count(*) FILTER (store_and_fwd_flag = 'Y') AS forwarded,
    count(*) FILTER (usable) AS usable_trips,
    sum(trip_distance::DOUBLE) FILTER (usable) AS total_distance,
    sum(fare_amount) FILTER (usable) AS total_fare,
    median(fare_amount) FILTER (usable) AS median_fare
FROM (
    SELECT *, isfinite(trip_distance) AND trip_distance > 0
        AND isfinite(fare_amount) AND fare_amount > 0 AS usable
    FROM trips)
GROUP BY vendor_id
"""
