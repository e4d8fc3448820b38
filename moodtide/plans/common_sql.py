"""Shared DuckDB expressions and subqueries used to build the SQL equivalents of the queries."""

from moodtide.functions.labels import KeywordLists
from moodtide.functions.lexicon import COUNTRY_KEYWORDS, SENTIMENT_KEYWORDS, SENTIMENTS

LANGUAGES = "('en', 'ru', 'uk', 'pl', 'de')"
SENTIMENT_COUNTS = ", ".join(
    f"count(*) FILTER (sentiment = '{name}') AS {name}" for name in SENTIMENTS
)


def lower(text: str) -> str:
    """Build SQL for full Unicode lower-casing. DuckDB's built-in ``lower`` drops the dot from a dotted capital I."""
    return f"lower(replace({text}, chr(304), 'i' || chr(775)))"


def clean_text_sql(text: str) -> str:
    trimmed = lower(f"trim({text}, ' ')")
    without_links = rf"regexp_replace({trimmed}, 'http[^ \t-\r]+', '', 'g')"
    without_mentions = f"regexp_replace({without_links}, '@[A-Za-z0-9_]+', '', 'g')"
    disallowed_chars = r"[^A-Za-z0-9\x{00C0}-\x{024F}\x{0400}-\x{04FF}]+"
    return f"regexp_replace({without_mentions}, '{disallowed_chars}', ' ', 'g')"


def keyword_label_sql(text: str, keywords: KeywordLists, default: str) -> str:
    cases = [
        f"WHEN regexp_matches({text}, '{'|'.join(words)}') THEN '{label}'"
        for label, words in keywords.items()
    ]
    return f"CASE {' '.join(cases)} ELSE '{default}' END"


def threshold(value: str, window: str = "") -> str:
    return f"avg({value}) OVER ({window}) + 2 * stddev_samp({value}) OVER ({window})"


_DATE = r"""try_cast(CASE
    WHEN starts_with(written, '0000') THEN NULL
    WHEN regexp_full_match(written, '\d{4}') THEN written || '-01-01'
    WHEN regexp_full_match(written, '\d{4}-\d\d?') THEN written || '-01'
    ELSE regexp_extract(written, '^(\d{4}-\d\d?-\d\d?)($|[ T])', 1) END AS DATE)"""

_INSTANT = r"""CASE WHEN date IS NOT NULL
    AND regexp_full_match(written, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
    THEN try_cast(written || if(regexp_matches(written, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ) END"""

_PIECES = r"""string_split(regexp_replace(hashtags, '\{text:|''text'':|''indices'':|[{}\[\]'':]|\d+', ' ', 'g'), ',')"""
_TAGS = f"""[tag FOR tag IN [trim({lower("piece")}, ' ') FOR piece IN {_PIECES}]
    IF length(tag) > 2 AND tag NOT IN ('text', 'indices')]"""

# Tweets with all row-level derived columns.
DERIVED = f"""(SELECT *, trim(created_at, ' ') AS written, {_DATE} AS date, {_INSTANT} AS created_utc,
    {clean_text_sql("text")} AS text_clean, coalesce(lang IN {LANGUAGES} AND text_clean <> '', false) AS is_clean,
    {keyword_label_sql(lower("location"), COUNTRY_KEYWORDS, "Other")} AS user_location, {_TAGS} AS tags FROM tweets)"""

CLEAN = f"""(SELECT *, {keyword_label_sql("text_clean", SENTIMENT_KEYWORDS, "neutral")} AS sentiment,
    if(text_clean = ' ', [], string_split(rtrim(text_clean, ' '), ' ')) AS words FROM {DERIVED} WHERE is_clean)"""

LATEST = f"(SELECT * FROM {DERIVED} QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC) = 1)"

JOINED_PREDICTIONS = f"(SELECT * FROM predictions JOIN {DERIVED} USING (tweet_id))"
