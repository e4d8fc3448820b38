"""DuckDB SQL equivalents of the hashtag queries."""

from moodtide.plans.common_sql import CLEAN, DERIVED, LATEST, threshold

_TAGGED_TWEETS = f"(SELECT tweet_id, date, retweet_count, unnest(list_distinct(tags)) AS tag FROM {LATEST})"

TAG_OCCURRENCES_SQL = f"SELECT tweet_id, unnest(tags) AS tag FROM {DERIVED}"

TOP_TAGS_SQL = f"""
SELECT tag, row_number() OVER (ORDER BY count(*) DESC, tag)::INT AS position, count(*) AS occurrences,
    count(DISTINCT tweet_id) AS distinct_tweets
FROM ({TAG_OCCURRENCES_SQL}) GROUP BY tag QUALIFY position <= 10
"""

TOP_TAGS_BY_COUNTRY_SQL = f"""
SELECT user_location, tag, row_number() OVER (PARTITION BY user_location ORDER BY count(*) DESC, tag)::INT AS position,
    count(*) AS occurrences, count(*) FILTER (sentiment = 'positive') AS positive,
    count(*) FILTER (sentiment = 'negative') AS negative
FROM (SELECT user_location, sentiment, unnest(tags) AS tag FROM {CLEAN} WHERE user_location <> 'Other')
GROUP BY user_location, tag QUALIFY position <= 10
"""

RISING_TAGS_SQL = f"""
WITH weekly AS (
    SELECT date_trunc('week', date)::DATE AS week, tag, count(*) AS tweets
    FROM {_TAGGED_TWEETS} WHERE date IS NOT NULL GROUP BY ALL
), gains AS (
    SELECT this.*, coalesce(earlier.tweets, 0) AS previous_tweets, this.tweets - previous_tweets AS gain
    FROM weekly AS this LEFT JOIN weekly AS earlier ON earlier.tag = this.tag AND earlier.week = this.week - 7
)
SELECT week, tag, row_number() OVER (PARTITION BY week ORDER BY gain DESC, tag)::INT AS position, tweets,
    previous_tweets, gain
FROM gains WHERE gain > 0 QUALIFY position <= 10
"""

PEAK_DAY_TAGS_SQL = f"""
WITH daily AS (
    SELECT date, sum(coalesce(retweet_count, 0)) AS total FROM {LATEST} WHERE date IS NOT NULL GROUP BY date
), peaks AS (
    SELECT date FROM daily QUALIFY total > {threshold("total")}
), totals AS (
    SELECT date, tag, count(*) AS tweets, sum(coalesce(retweet_count, 0))::BIGINT AS retweets
    FROM {_TAGGED_TWEETS} SEMI JOIN peaks USING (date) GROUP BY ALL
)
SELECT date, tag, row_number() OVER (PARTITION BY date ORDER BY retweets DESC, tag)::INT AS position, tweets, retweets
FROM totals QUALIFY position <= 5
"""

TAG_PAIRS_SQL = f"""
WITH uses AS (SELECT tweet_id, tag, count(*) OVER (PARTITION BY tag) AS tweets FROM {_TAGGED_TWEETS}),
together AS (
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS together, a.tweets AS tweets_a, b.tweets AS tweets_b
    FROM uses AS a JOIN uses AS b ON a.tweet_id = b.tweet_id AND a.tag < b.tag GROUP BY ALL HAVING count(*) >= 5
)
SELECT *, together * (SELECT count(DISTINCT tweet_id) FROM uses) / (tweets_a * tweets_b) AS lift FROM together
"""
