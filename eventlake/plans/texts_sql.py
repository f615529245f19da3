"""Reference SQL defining the expected results of the plans in ``texts``."""

from eventlake.plans.common_sql import PUSH_COMMITS, split_lines, vowels

COUNT_TOTAL_VOWELS = (
    f"SELECT coalesce(sum({vowels('body')}), 0)::BIGINT AS vowels FROM text_files"
)

SPLIT_TEXT_LINES = f"""
SELECT text_id, line_no::INTEGER AS line_no, line, {vowels("line")} AS vowels
FROM (
    SELECT text_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT text_id, {split_lines("body")} AS lines FROM text_files))
"""

DOCUMENT_VOWEL_RATES = f"""
SELECT *, vowels / nullif(characters, 0) AS vowel_rate
FROM (
    SELECT lang, count(*) AS documents, coalesce(sum(length(text)), 0)::BIGINT AS characters,
        coalesce(sum({vowels("text")}), 0)::BIGINT AS vowels
    FROM documents
    GROUP BY lang)
"""

COMMIT_MESSAGE_STATS = f"""
SELECT repository_id, count(*) AS commits,
    coalesce(sum(len({split_lines("message")})), 0)::BIGINT AS message_lines,
    coalesce(sum({vowels("message")}), 0)::BIGINT AS vowels
FROM (
    FROM {PUSH_COMMITS}
    WHERE repository_id IS NOT NULL AND sha IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repository_id, sha ORDER BY line_id, commit_no) = 1)
GROUP BY repository_id
"""
