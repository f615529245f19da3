"""DuckDB SQL fragments shared by the reference queries. Timestamps are timezone-naive UTC."""

IS_CURATED = "event_type IN ('PushEvent', 'ForkEvent', 'PublicEvent', 'WatchEvent', 'PullRequestEvent')"
EVENT_HOUR = "date_trunc('hour', created_at)"
EVENT_DATE = "created_at::DATE"
TRIP_COLUMNS = "vendor_id, trip_id, trip_distance, fare_amount, store_and_fwd_flag"


def utc_time(expr: str) -> str:
    """Build SQL that parses ``expr`` as an event timestamp, yielding NULL if invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'
        THEN try_strptime({expr}, '%Y-%m-%dT%H:%M:%SZ') END"""


def json_integer(path: str) -> str:
    """Build SQL that extracts ``path`` from ``doc`` if it is a 64-bit JSON integer, else NULL."""
    return f"""CASE WHEN json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string(doc, '$.{path}') AS BIGINT) END"""


def vowels(expr: str) -> str:
    """Build SQL that counts the ASCII vowels in ``expr``."""
    return f"length(regexp_replace({expr}, '[^aeiouAEIOU]', '', 'g'))"


def split_lines(expr: str) -> str:
    """Build SQL that splits ``expr`` into a list of lines."""
    line_break_pattern = r"\r\n|[\n\r\x0B\f\x1C-\x1E\x{85}\x{2028}\x{2029}]"
    return f"""CASE WHEN {expr} = '' THEN [] ELSE string_split(
        regexp_replace(regexp_replace({expr}, '{line_break_pattern}', chr(10), 'g'), '\\n\\z', ''), chr(10))
        END"""


def raw_folder(year: str, month: str, day: str, hour: str) -> str:
    """Build SQL that formats the raw zone partition path for the given partition values."""
    return f"printf('year=%04d/month=%02d/day=%02d/hour=%d', {year}, {month}, {day}, {hour})"


def parse_lines(relation: str) -> str:
    """Build a subquery that adds ``doc`` (the line, if a JSON object) and the flattened fields."""
    return f"""(
    SELECT *, {utc_time("written_time")} AS created_at FROM (
        SELECT *,
            doc ->> '$.id' AS event_id,
            doc ->> '$.type' AS event_type,
            doc ->> '$.created_at' AS written_time,
            {json_integer("repo.id")} AS repository_id,
            doc ->> '$.repo.name' AS repository_name,
            doc ->> '$.repo.url' AS repository_url,
            {json_integer("actor.id")} AS user_id,
            doc ->> '$.actor.login' AS user_name,
            doc ->> '$.actor.url' AS user_url,
            doc ->> '$.actor.avatar_url' AS user_avatar_url,
            {json_integer("org.id")} AS org_id,
            doc ->> '$.org.login' AS org_name,
            doc ->> '$.org.url' AS org_url,
            doc ->> '$.org.avatar_url' AS org_avatar_url,
            {json_integer("payload.push_id")} AS push_id,
            {json_integer("payload.distinct_size")} AS number_of_commits,
            doc ->> '$.payload.pull_request.base.repo.language' AS language
        FROM (
            SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^[ \\t]*\\{{')
                THEN line END AS doc
            FROM {relation})))"""


def curated(relation: str) -> str:
    """Build a subquery that filters lines to the curated event types and adds calendar columns."""
    return f"(SELECT *, {CALENDAR_COLUMNS} FROM {parse_lines(relation)} WHERE {IS_CURATED})"


def landed(relation: str) -> str:
    """Build a subquery of lines with valid archive names, parsing ``file_date`` and ``file_hour``."""
    return f"""(
    SELECT *, try_cast(file_name[1:10] AS DATE) AS file_date,
        try_cast(regexp_extract(file_name, '-(\\d+)\\.json', 1) AS INTEGER) AS file_hour
    FROM {relation}
    WHERE regexp_full_match(file_name, '\\d{{4}}-\\d\\d-\\d\\d-(\\d|1\\d|2[0-3])\\.json\\.gz')
        AND file_name NOT LIKE '0000%' AND file_date IS NOT NULL)"""


def record_columns(id_type: str) -> str:
    """Build the SELECT list for the 24 columns of the curated schema."""
    return f"""event_id, event_type, created_at,
    repository_id::{id_type} AS repository_id, repository_name, repository_url,
    user_id::{id_type} AS user_id, user_name, user_url, user_avatar_url,
    org_id::{id_type} AS org_id, org_name, org_url, org_avatar_url,
    push_id::{id_type} AS push_id, number_of_commits, language,
    year, month, day, hour, minute, second, ts"""


CALENDAR_COLUMNS = """
    year(created_at)::INTEGER AS year, month(created_at)::INTEGER AS month,
    day(created_at)::INTEGER AS day, hour(created_at)::INTEGER AS hour,
    minute(created_at)::INTEGER AS minute, second(created_at)::INTEGER AS second,
    epoch(created_at)::BIGINT AS ts"""

RAW_PARTITION_COLUMNS = """year(file_date)::INTEGER AS year, month(file_date)::INTEGER AS month,
    day(file_date)::INTEGER AS day, file_hour AS hour"""

FIRST_BATCH = curated("archive_lines")
SECOND_BATCH = curated("refetched_lines")

# Lines from the latest download of each archive.
LATEST_LINES = """(
    SELECT * FROM archive_lines WHERE file_name NOT IN (SELECT file_name FROM refetched_lines)
    UNION ALL SELECT * FROM refetched_lines)"""

# The first download after a dynamic overwrite of the hourly partitions present in the second.
RELOADED = f"""(
    SELECT *, false AS is_second FROM {FIRST_BATCH} old
    WHERE NOT EXISTS (
        SELECT 1 FROM {SECOND_BATCH} new
        WHERE date_trunc('hour', new.created_at)
            IS NOT DISTINCT FROM date_trunc('hour', old.created_at))
    UNION ALL SELECT *, true FROM {SECOND_BATCH})"""

HISTORY = f"""(
    SELECT id AS event_id, type AS event_type, {utc_time("created_at")} AS created_at,
        repo.id AS repository_id, repo.name AS repository_name, repo.url AS repository_url,
        actor.id AS user_id, actor.login AS user_name, actor.url AS user_url,
        actor.avatar_url AS user_avatar_url,
        org.id AS org_id, org.login AS org_name, org.url AS org_url,
        org.avatar_url AS org_avatar_url,
        payload.push_id AS push_id, payload.distinct_size AS number_of_commits,
        payload.pull_request.base.repo.language AS language,
        payload.action AS action, payload.number AS number,
        payload.pull_request.merged AS merged, payload.pull_request.additions AS additions,
        payload.forkee.id AS fork_id,
        make_timestamp(epoch_us(archive_hour)) AS archive_hour
    FROM event_history)"""

CURATED_HISTORY = f"(SELECT * FROM {HISTORY} WHERE {IS_CURATED})"

REQUESTED_HOURS = """(
    SELECT day::DATE AS archive_date, hour::INTEGER AS hour, count(*) AS requests,
        strftime(day, '%Y-%m-%d-') || hour || '.json.gz' AS source_name
    FROM (
        SELECT day, unnest(range(24)) AS hour FROM (
            SELECT unnest(generate_series(
                start_date, coalesce(end_date, start_date), INTERVAL 1 DAY)) AS day
            FROM download_requests))
    GROUP BY day, hour)"""

PUSH_COMMITS = f"""(
    SELECT line_id, commit_no::INTEGER AS commit_no, event_id, repository_id,
        element ->> '$.sha' AS sha, element ->> '$.message' AS message,
        CASE WHEN json_type(element, '$.distinct') = 'BOOLEAN'
            THEN (element ->> '$.distinct') = 'true' END AS is_distinct
    FROM (
        SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS commit_no
        FROM (
            SELECT line_id, event_id, repository_id,
                json_extract(doc, '$.payload.commits[*]') AS elements
            FROM {parse_lines("archive_lines")} WHERE event_type = 'PushEvent')))"""
