"""DuckDB SQL equivalents of the cleaning and labelling queries."""

from moodtide.functions.lexicon import SENTIMENT_KEYWORDS, TARGET_LANGUAGES
from moodtide.plans.common_sql import CLEAN, DERIVED, LATEST, lower

CLEAN_TEXTS_SQL = f"SELECT tweet_id, lang, text_clean FROM {CLEAN}"

KEYWORD_SENTIMENT_SQL = f"SELECT tweet_id, lang, sentiment FROM {CLEAN}"

COUNTRIES_SQL = f"SELECT tweet_id, location, user_location FROM {DERIVED}"

CREATION_TIMES_SQL = f"SELECT tweet_id, created_at, date, created_utc FROM {DERIVED}"

LATEST_TWEETS_SQL = f"""
SELECT tweet_id, text, retweet_count, like_count, collected_at, fetches, stored_rows
FROM {LATEST} JOIN (
    SELECT tweet_id, count(DISTINCT collected_at) AS fetches, count(*) AS stored_rows FROM tweets GROUP BY tweet_id
) USING (tweet_id)
"""

RULE_SENTIMENT_SQL = f"""
WITH decided AS (
    SELECT tweet_id, (
        SELECT min(rule_id) FROM sentiment_rules AS r
        WHERE (r.lang IS NULL OR r.lang = t.lang) AND keyword <> '' AND contains(text_clean, {lower("keyword")})
    ) AS rule_id FROM {CLEAN} AS t
)
SELECT tweet_id, coalesce(sentiment, 'neutral') AS sentiment, rule_id
FROM decided LEFT JOIN sentiment_rules USING (rule_id)
"""

RULE_COUNTRIES_SQL = f"""
WITH places AS (SELECT tweet_id, {lower("location")} AS place FROM tweets),
decided AS (
    SELECT tweet_id,
        (SELECT min(rule_id) FROM place_rules WHERE keyword <> '' AND contains(place, {lower("keyword")})) AS rule_id
    FROM places
)
SELECT tweet_id, coalesce(country, 'Other') AS country, rule_id FROM decided LEFT JOIN place_rules USING (rule_id)
"""

LANGUAGE_DISTRIBUTION_SQL = f"""
SELECT lang, count(*) AS raw_rows, count(DISTINCT tweet_id) AS distinct_tweets,
    count(*) FILTER (is_clean) AS clean_rows, clean_rows / nullif(sum(clean_rows) OVER (), 0) AS clean_share
FROM {DERIVED} GROUP BY lang
"""

_KEYWORDS = ", ".join(
    f"('{word}', '{polarity}')"
    for polarity, words in SENTIMENT_KEYWORDS.items()
    for word in words
)

KEYWORD_HITS_SQL = f"""
WITH grid AS (SELECT *, unnest({list(TARGET_LANGUAGES)}) AS lang FROM (VALUES {_KEYWORDS}) AS k (keyword, polarity))
SELECT keyword, lang, polarity, count(*) FILTER (contains(text_clean, keyword)) AS hit_rows,
    count(*) FILTER (list_contains(words, keyword)) AS whole_word_rows
FROM grid LEFT JOIN {CLEAN} USING (lang) GROUP BY ALL
"""

UNMATCHED_LOCATIONS_SQL = f"""
WITH places AS (
    SELECT trim({lower("location")}, ' ') AS place, count(DISTINCT user_id) AS users, count(*) AS tweet_rows
    FROM {DERIVED} WHERE user_location = 'Other' AND place <> '' GROUP BY place
)
SELECT place, row_number() OVER (ORDER BY users DESC, place)::INT AS position, users, tweet_rows
FROM places QUALIFY position <= 100
"""
