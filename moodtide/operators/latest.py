"""Deduplication of overlapping exports to the latest row per tweet.

All of these are aggregations, so each task partially aggregates its rows before the shuffle, and a tweet that was
fetched millions of times shuffles at most one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.functions.times import parse_local_date


def deduplicate_tweets(
    tweets: DataFrame, order_by: Column | str, *columns: Column | str
) -> DataFrame:
    """Return ``tweet_id`` and ``columns`` from each tweet's row with the greatest ``order_by``, preserving nulls."""
    packed = tweets.select(
        "tweet_id", F.struct(*columns).alias("row"), F.struct(order_by).alias("order")
    )
    return (
        packed.groupBy("tweet_id")
        .agg(F.max_by("row", "order").alias("row"))
        .select("tweet_id", "row.*")
    )


def latest_rows(tweets: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``tweet_id`` and ``columns`` of each tweet's latest fetch, evaluating expressions before the shuffle."""
    return deduplicate_tweets(tweets, "collected_at", *columns)


def latest_dated_rows(tweets: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``latest_rows`` with a ``date`` column, dropping tweets whose latest fetch has no parseable date."""
    latest = latest_rows(tweets, parse_local_date("created_at").alias("date"), *columns)
    return latest.filter(F.col("date").isNotNull())


def fetch_history(tweets: DataFrame) -> DataFrame:
    """Return each tweet's latest text and counts, with its number of distinct ``fetches`` and of ``stored_rows``.

    The distinct count takes two shuffles, so it is computed separately and the text is shuffled only once.
    """
    latest = latest_rows(tweets, "text", "retweet_count", "like_count", "collected_at")
    counts = tweets.groupBy("tweet_id").agg(
        F.count_distinct("collected_at").alias("fetches"),
        F.count("*").alias("stored_rows"),
    )
    duplicate_counts = counts.filter(F.col("stored_rows") > 1)
    return latest.join(duplicate_counts, "tweet_id", "left").fillna(
        1, ["fetches", "stored_rows"]
    )
