"""DuckDB SQL for the expected output of the streaming jobs once all input has been processed."""

from moodtide.plans.common_sql import (
    CLEAN,
    DERIVED,
    LATEST,
    SENTIMENT_COUNTS,
    threshold,
)

LABELLED_TWEETS_SQL = f"SELECT tweet_id, collected_at, lang, text_clean, sentiment, user_location, date FROM {CLEAN}"

DAILY_FETCH_SENTIMENT_SQL = f"""
SELECT date, {SENTIMENT_COUNTS}
FROM (SELECT DISTINCT tweet_id, collected_at, date, sentiment FROM {CLEAN}) GROUP BY date
"""

HOURLY_HASHTAGS_SQL = f"""
WITH uses AS (
    SELECT date_trunc('hour', created_utc AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, unnest(tags) AS tag,
        collected_at > created_utc + INTERVAL 48 HOUR AS is_late
    FROM {DERIVED} WHERE created_utc IS NOT NULL
)
SELECT hour_start, tag, count(*) FILTER (NOT is_late) AS on_time, count(*) FILTER (is_late) AS late
FROM uses GROUP BY ALL
"""

CURRENT_TWEETS_SQL = f"""
SELECT tweet_id, collected_at, text, retweet_count, like_count, reply_count, user_followers FROM {LATEST}
"""

CURRENT_ENGAGEMENT_SQL = f"""
WITH daily AS (SELECT date, sum(coalesce(retweet_count, 0))::BIGINT AS interactions FROM {LATEST} GROUP BY date)
SELECT *, {threshold("interactions")} AS threshold,
    coalesce(date IS NOT NULL AND interactions > threshold, false) AS is_peak
FROM daily
"""

COUNTRY_ACCURACY_SQL = f"""
SELECT user_location, sentiment, count(*) AS scored, count(*) FILTER (prediction = label) AS correct
FROM predictions LEFT JOIN {LATEST} USING (tweet_id) GROUP BY ALL
"""
