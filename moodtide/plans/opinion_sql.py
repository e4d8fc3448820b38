"""DuckDB SQL equivalents of the opinion queries."""

from moodtide.plans.common_sql import (
    CLEAN,
    JOINED_PREDICTIONS,
    SENTIMENT_COUNTS,
    threshold,
)

_TAG_PAIRS = f"(SELECT date, sentiment, unnest(tags) AS tag FROM {JOINED_PREDICTIONS})"

PREDICTIONS_WITH_DETAILS_SQL = f"""
SELECT tweet_id, sentiment, prediction, label, created_at, location, hashtags, retweet_count, lang, user_location, date
FROM {JOINED_PREDICTIONS}
"""

DAILY_SENTIMENT_SQL = f"SELECT date, {SENTIMENT_COUNTS} FROM {JOINED_PREDICTIONS} GROUP BY date ORDER BY date NULLS FIRST"

COUNTRY_SENTIMENT_SQL = f"""
SELECT user_location, {SENTIMENT_COUNTS}, count(*) AS total,
    row_number() OVER (ORDER BY count(*) DESC, user_location)::INT AS position
FROM {JOINED_PREDICTIONS} WHERE user_location <> 'Other' GROUP BY user_location
"""

TOP_HASHTAG_SENTIMENT_SQL = f"""
WITH uses AS {_TAG_PAIRS},
ranked AS (SELECT tag, row_number() OVER (ORDER BY count(*) DESC, tag)::INT AS position FROM uses GROUP BY tag)
SELECT tag, sentiment, if(starts_with(tag, '#'), tag, '#' || tag) AS hashtag, position, count(*) AS occurrences
FROM uses JOIN ranked USING (tag) WHERE position <= 10 GROUP BY ALL
"""

DAILY_HASHTAG_SENTIMENT_SQL = (
    f"SELECT date, tag, {SENTIMENT_COUNTS} FROM {_TAG_PAIRS} GROUP BY date, tag"
)

DAILY_ENGAGEMENT_SQL = f"""
WITH daily AS (SELECT date, sum(coalesce(retweet_count, 0))::BIGINT AS interactions FROM {JOINED_PREDICTIONS} GROUP BY date)
SELECT *, {threshold("interactions")} AS threshold,
    coalesce(date IS NOT NULL AND interactions > threshold, false) AS is_peak
FROM daily
"""

TOP_PEAKS_SQL = f"""
SELECT date, row_number() OVER (ORDER BY interactions DESC, date)::INT AS position,
    strftime(date, '%d-%m-%Y') AS day_label, interactions, threshold
FROM ({DAILY_ENGAGEMENT_SQL}) WHERE is_peak QUALIFY position <= 3
"""

OPINION_REPORTS_SQL = f"""
SELECT 'daily' AS section, date::VARCHAR AS item, sentiment, count(*) AS value, false AS is_peak
FROM {JOINED_PREDICTIONS} GROUP BY ALL
UNION ALL SELECT 'country', user_location, sentiment, count(*), false
FROM {JOINED_PREDICTIONS} WHERE user_location <> 'Other' GROUP BY ALL
UNION ALL SELECT 'hashtag', tag, sentiment, occurrences, false FROM ({TOP_HASHTAG_SENTIMENT_SQL})
UNION ALL SELECT 'engagement', date::VARCHAR, NULL, interactions, is_peak FROM ({DAILY_ENGAGEMENT_SQL})
"""

MONTHLY_LANGUAGE_SENTIMENT_SQL = f"""
SELECT date_trunc('month', date)::DATE AS month, lang, {SENTIMENT_COUNTS},
    (positive - negative) / count(*) AS net_sentiment
FROM {CLEAN} GROUP BY month, lang
"""

MONTHLY_COUNTRY_SENTIMENT_SQL = f"""
WITH monthly AS (
    SELECT user_location, date_trunc('month', date)::DATE AS month, count(*) AS tweets,
        avg(CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END) AS net_sentiment
    FROM {CLEAN} WHERE date IS NOT NULL AND user_location <> 'Other' GROUP BY ALL
)
SELECT this.*, earlier.net_sentiment AS previous_net
FROM monthly AS this LEFT JOIN monthly AS earlier
    ON earlier.user_location = this.user_location AND earlier.month = this.month - INTERVAL 1 MONTH
"""

ROLLING_SENTIMENT_SQL = f"""
WITH daily AS (SELECT date, count(*) AS posts, {SENTIMENT_COUNTS} FROM {CLEAN} GROUP BY date),
calendar AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM daily)
SELECT date, coalesce(posts, 0) AS tweets, coalesce(sum(posts) OVER recent, 0)::BIGINT AS tweets_7d,
    sum(positive) OVER recent / sum(posts) OVER recent AS positive_share_7d,
    sum(negative) OVER recent / sum(posts) OVER recent AS negative_share_7d
FROM calendar LEFT JOIN daily USING (date) WINDOW recent AS (ORDER BY date ROWS 6 PRECEDING)
"""
