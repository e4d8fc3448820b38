"""DuckDB SQL equivalents of the ingestion queries, except those that decompress gzip files."""

from moodtide.plans.common_sql import LANGUAGES, LATEST, clean_text_sql


def _parse_id(field: str) -> str:
    return (
        f"if(regexp_full_match({field}, '[0-9]+'), try_cast({field} AS BIGINT), NULL)"
    )


def _parse_count(field: str) -> str:
    number_expr = rf"regexp_extract({field}, '^[ \t-\r]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[ \t-\r]*$', 1)"
    return f"coalesce(try_cast(trunc(try_cast({number_expr} AS DOUBLE)) AS BIGINT), 0)"


TYPED_RECORDS_SQL = f"""
SELECT file_path, record_no, {_parse_id("c9")} AS tweet_id, coalesce(c12, '') AS text, coalesce(c10, '') AS created_at,
    coalesce(c4, '') AS location, coalesce(c13, '') AS hashtags, {_parse_count("c11")} AS retweet_count,
    {_parse_count("c6")} AS user_followers, c14 AS lang
FROM export_rows WHERE c14 IN {LANGUAGES} AND tweet_id IS NOT NULL
"""

RECORD_VERDICTS_SQL = f"""
SELECT file_path, record_no, CASE
    WHEN c14 IS NULL THEN 'short'
    WHEN c14 NOT IN {LANGUAGES} THEN 'language'
    WHEN {_parse_id("c9")} IS NULL THEN 'bad_id'
    WHEN coalesce({clean_text_sql("c12")}, '') = '' THEN 'empty_text'
    ELSE 'ok' END AS verdict
FROM export_rows
"""

CLEAN_JSON_TWEETS_SQL = f"""
WITH objects AS MATERIALIZED (SELECT * FROM json_lines WHERE json_valid(line))
SELECT file_path, line_no, {_parse_id("(line ->> 'tweet_id')")} AS tweet_id, line ->> 'text' AS text,
    coalesce(line ->> 'created_at', '') AS created_at, coalesce(line ->> 'location', '') AS location,
    coalesce(line ->> 'hashtags', '') AS hashtags, {_parse_count("(line ->> 'retweet_count')")} AS retweet_count,
    {_parse_count("(line ->> 'user_followers')")} AS user_followers, line ->> 'lang' AS lang, {clean_text_sql("text")} AS text_clean
FROM objects WHERE lang IN {LANGUAGES} AND tweet_id IS NOT NULL AND text_clean <> ''
"""

MERGED_TWEETS_SQL = f"""
WITH stored_rows AS (
    SELECT tweet_id, text, created_at, location, hashtags, retweet_count, user_followers, lang FROM {LATEST}
), incoming AS (
    SELECT * EXCLUDE (file_path, record_no) FROM ({TYPED_RECORDS_SQL})
    QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY file_path DESC, record_no DESC) = 1
)
SELECT *, if(tweet_id IN (SELECT tweet_id FROM stored_rows), 'replaced', 'inserted') AS origin FROM incoming
UNION ALL SELECT *, 'kept' FROM stored_rows ANTI JOIN incoming USING (tweet_id)
"""
