"""DuckDB SQL equivalents of the activity queries."""

from moodtide.plans.common_sql import LATEST, clean_text_sql, threshold

_IS_REPOST = "coalesce(starts_with(text, 'RT @'), false)"

_MESSAGES = f"""(SELECT *, regexp_replace(trim(text_clean, ' '), '^rt ', '') AS message
    FROM {LATEST} WHERE is_clean AND message <> '')"""

INTERACTION_PEAKS_SQL = f"""
WITH amounts AS (
    SELECT date, unnest(['retweet', 'like', 'reply']) AS kind, unnest([retweet_count, like_count, reply_count]) AS n
    FROM {LATEST} WHERE date IS NOT NULL
), daily AS (SELECT date, kind, sum(coalesce(n, 0))::BIGINT AS total FROM amounts GROUP BY ALL)
SELECT *, {threshold("total", "days")} AS threshold,
    (total - avg(total) OVER days) / stddev_samp(total) OVER days AS z_score
FROM daily WINDOW days AS (PARTITION BY kind) QUALIFY total > threshold
"""

DISCUSSION_BURSTS_SQL = f"""
WITH daily AS (SELECT date, count(*) AS volume FROM {LATEST} WHERE date IS NOT NULL GROUP BY date),
hot AS (SELECT * FROM daily QUALIFY volume > {threshold("volume")}),
starts AS (SELECT date AS start_date FROM hot WHERE date - 1 NOT IN (SELECT date FROM hot))
SELECT start_date, max(date) AS end_date, count(*)::INT AS days, sum(volume)::BIGINT AS tweets,
    first(date ORDER BY volume DESC, date) AS peak_date, max(volume) AS peak_tweets
FROM hot ASOF JOIN starts ON date >= start_date GROUP BY start_date
"""

VIRAL_TWEETS_SQL = f"""
SELECT tweet_id, date, user_id, retweet_count, {threshold("retweet_count", "PARTITION BY date")} AS threshold,
    if(user_followers > 0, retweet_count / user_followers, NULL) AS retweets_per_follower
FROM {LATEST} WHERE date IS NOT NULL AND retweet_count IS NOT NULL AND NOT {_IS_REPOST}
QUALIFY retweet_count - threshold > 1e-6
"""

MESSAGE_SPREAD_SQL = f"""
SELECT message, count(DISTINCT user_id) AS users, count(*) AS tweets, min(date) AS first_date, max(date) AS last_date,
    first(tweet_id ORDER BY created_utc NULLS LAST, tweet_id) AS first_tweet_id
FROM {_MESSAGES} GROUP BY message HAVING users >= 5
"""

WIDE_ADOPTIONS = f"""(
    SELECT message, user_id, min(date) AS date, greatest(max(user_followers), 0) AS followers
    FROM {_MESSAGES} WHERE user_id IS NOT NULL GROUP BY message, user_id
    QUALIFY count(*) OVER (PARTITION BY message) >= 5)"""

MESSAGE_CASCADES_SQL = f"""
SELECT message, date, count(*) AS new_users, sum(followers)::BIGINT AS audience,
    sum(count(*)) OVER (PARTITION BY message ORDER BY date)::BIGINT AS users_so_far
FROM {WIDE_ADOPTIONS} GROUP BY message, date
"""

ACCOUNT_BEHAVIOUR_SQL = f"""
WITH posts AS (SELECT *, count(date) OVER (PARTITION BY user_id, date) AS that_day FROM {LATEST})
SELECT user_id, count(*) AS tweets, count(DISTINCT date) AS active_days, max(that_day) AS busiest_day_tweets,
    avg({_IS_REPOST}::INT) AS repost_share, count(reply_to_id) / count(*) AS reply_share,
    avg(retweet_count) AS mean_retweets, avg(like_count) AS mean_likes, max(user_followers) AS max_followers,
    coalesce(bool_or(user_verified), false) AS verified
FROM posts WHERE user_id IS NOT NULL GROUP BY user_id
"""

_WORD_PAIRS = (
    "list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])"
)

FALSE_CLAIM_SPREAD_SQL = f"""
WITH adoptions AS MATERIALIZED {WIDE_ADOPTIONS},
claims AS (
    SELECT claim_id, {_WORD_PAIRS} AS pairs
    FROM (SELECT claim_id, string_split(regexp_replace(trim({clean_text_sql("claim")}, ' '), '^rt ', ''), ' ') AS words
          FROM false_claims)
), messages AS (
    SELECT message, {_WORD_PAIRS} AS pairs
    FROM (SELECT DISTINCT message, string_split(message, ' ') AS words FROM adoptions)
), matches AS (
    SELECT claim_id, message
    FROM (SELECT claim_id, len(pairs) AS wanted, unnest(pairs) AS pair FROM claims)
    JOIN (SELECT message, len(pairs) AS held, unnest(pairs) AS pair FROM messages) USING (pair)
    GROUP BY claim_id, message, wanted, held HAVING count(*) >= 4 AND count(*) / least(wanted, held) >= 0.6e0
), first_posts AS (
    SELECT claim_id, user_id, min(date) AS date, max(followers) AS followers
    FROM adoptions JOIN matches USING (message) GROUP BY claim_id, user_id
)
SELECT claim_id, date, count(*) AS new_users, sum(followers)::BIGINT AS audience,
    sum(count(*)) OVER (PARTITION BY claim_id ORDER BY date NULLS LAST)::BIGINT AS users_so_far
FROM first_posts GROUP BY claim_id, date
"""

COORDINATED_MESSAGES_SQL = f"""
WITH shared AS MATERIALIZED (SELECT message, users FROM ({MESSAGE_SPREAD_SQL})),
posts AS MATERIALIZED (
    SELECT message, user_id, epoch_us(created_utc) AS micros FROM {_MESSAGES} JOIN shared USING (message)
), co_posts AS (
    SELECT message, ours.user_id, count(*) OVER (PARTITION BY ours.user_id, theirs.user_id) >= 2 AS are_partners
    FROM posts AS ours JOIN posts AS theirs USING (message)
    WHERE ours.user_id <> theirs.user_id AND abs(ours.micros - theirs.micros) <= 10_800_000_000
    GROUP BY message, ours.user_id, theirs.user_id
)
SELECT message, users, count(DISTINCT user_id) AS close_users,
    count(DISTINCT user_id) FILTER (are_partners) AS partnered_users, 2 * partnered_users >= users AS is_suspect
FROM shared LEFT JOIN co_posts USING (message) GROUP BY message, users
"""
