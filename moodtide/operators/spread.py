"""Spread analysis for messages that many accounts repost or copy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.lexicon import TARGET_LANGUAGES
from moodtide.functions.text import clean, strip_repost_marker
from moodtide.functions.times import parse_utc_timestamp, parse_local_date
from moodtide.operators.latest import latest_rows

MIN_ACCOUNTS = 5


def latest_messages(tweets: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest ``tweet_id``, ``message``, ``user_id``, ``date`` and ``columns`` of each clean tweet.

    Tweets with an empty message are excluded.
    """
    message = F.when(
        F.col("lang").isin(*TARGET_LANGUAGES), strip_repost_marker(clean("text"))
    ).alias("message")
    latest = latest_rows(
        tweets,
        message,
        "user_id",
        parse_local_date("created_at").alias("date"),
        *columns
    )
    return latest.filter(F.col("message") != "")


def widely_shared_messages(
    tweets: DataFrame, min_accounts: int = MIN_ACCOUNTS
) -> DataFrame:
    """Return the counts, date range and first tweet of each message posted by at least ``min_accounts`` accounts.

    Messages are compared ignoring case, links, mentions, punctuation and the repost marker.
    """
    sort_key = F.struct(F.col("created_utc").isNull(), "created_utc", "tweet_id")
    return (
        latest_messages(tweets, parse_utc_timestamp("created_at").alias("created_utc"))
        .groupBy("message")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count("*").alias("tweets"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.min(sort_key)["tweet_id"].alias("first_tweet_id"),
        )
        .filter(F.col("users") >= min_accounts)
    )


def cascades(tweets: DataFrame, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Return ``daily_spread`` for messages posted by at least ``min_accounts`` accounts, including undated posts."""
    daily = daily_spread(message_adoptions(tweets), "message")
    total_users = F.sum("new_users").over(Window.partitionBy("message"))
    return (
        daily.withColumn("users", total_users)
        .filter(F.col("users") >= min_accounts)
        .drop("users")
    )


def message_adoptions(tweets: DataFrame) -> DataFrame:
    """Return ``first_posts`` for each message, excluding tweets without an author."""
    posts = latest_messages(
        tweets, F.greatest("user_followers", F.lit(0)).alias("followers")
    )
    return first_posts(posts.dropna(subset=["user_id"]), "message")


def first_posts(posts: DataFrame, key_col: str) -> DataFrame:
    """Return the first post ``date`` and maximum ``followers`` per ``key_col`` and account."""
    return posts.groupBy(key_col, "user_id").agg(
        F.min("date").alias("date"), F.max("followers").alias("followers")
    )


def daily_spread(adoptions: DataFrame, key_col: str) -> DataFrame:
    """Aggregate adoptions by ``key_col`` and date, with one row for each day that has new accounts.

    ``new_users`` counts those accounts, ``audience`` sums their followers, and ``users_so_far`` is the running total.
    Accounts with only undated posts sort last, under a null date. Each window partition holds only one row per day.
    """
    daily = adoptions.groupBy(key_col, "date").agg(
        F.count("*").alias("new_users"), F.sum("followers").alias("audience")
    )
    date_window = Window.partitionBy(key_col).orderBy(F.asc_nulls_last("date"))
    return daily.withColumn("users_so_far", F.sum("new_users").over(date_window))
