"""DuckDB SQL equivalents of the network queries."""

from moodtide.plans.common_sql import LATEST, lower

_LINKS = f"""(
    SELECT DISTINCT {lower("user_name")} AS source, lower(handle) AS target
    FROM (SELECT user_name, unnest(regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1)) AS handle FROM tweets)
    WHERE user_name <> '' AND source <> target)"""

INFLUENCE_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED {_LINKS},
accounts AS MATERIALIZED (
    SELECT handle, sum(outgoing) AS out_links, sum(1 - outgoing)::BIGINT AS mentioned_by, count(*) OVER () AS n
    FROM (SELECT unnest([source, target]) AS handle, unnest([1, 0]) AS outgoing FROM links) GROUP BY handle
), scores AS (
    SELECT 0 AS step, handle, 1 / n AS score FROM accounts
    UNION ALL (
        WITH held AS (SELECT * FROM scores JOIN accounts USING (handle) WHERE step < 20),
        received AS (
            SELECT target AS handle, sum(score / out_links) AS amount
            FROM links JOIN held ON source = held.handle GROUP BY target
        )
        SELECT step + 1, handle,
            0.15e0 / n + 0.85e0 * (coalesce(amount, 0) + sum(if(out_links = 0, score, 0)) OVER () / n)
        FROM held LEFT JOIN received USING (handle)
    )
)
SELECT handle, score, mentioned_by FROM scores JOIN accounts USING (handle) WHERE step = 20
"""

MENTION_CIRCLES_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED {_LINKS},
tied AS MATERIALIZED (SELECT source, target FROM links INTERSECT SELECT target, source FROM links),
reached AS (
    SELECT source AS circle, source AS handle FROM tied GROUP BY source HAVING source < min(target)
    UNION SELECT circle, target FROM reached JOIN tied ON source = handle WHERE target > circle
), members AS (SELECT handle, min(circle) AS circle FROM reached GROUP BY handle)
SELECT handle, count(*) AS "ties", circle, count(*) OVER (PARTITION BY circle) AS circle_size
FROM members JOIN tied ON source = handle GROUP BY handle, circle
"""

REPLY_THREADS_SQL = f"""
WITH RECURSIVE posts AS MATERIALIZED (SELECT tweet_id, reply_to_id FROM {LATEST}),
rooted AS (
    SELECT tweet_id, tweet_id AS root_id, 0 AS depth FROM posts
    WHERE reply_to_id IS NULL OR reply_to_id NOT IN (SELECT tweet_id FROM posts)
    UNION ALL SELECT posts.tweet_id, root_id, depth + 1 FROM rooted JOIN posts ON reply_to_id = rooted.tweet_id
), sized AS (SELECT *, count(*) OVER (PARTITION BY root_id) AS thread_size FROM rooted)
SELECT tweet_id, root_id, depth, thread_size FROM posts LEFT JOIN sized USING (tweet_id)
"""
