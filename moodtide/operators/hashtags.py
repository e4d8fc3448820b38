"""Hashtag rankings over the full dataset. Ties are broken by tag in ascending order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.columns import sentiment_counts, sum_or_zero
from moodtide.functions.hashtags import (
    extract_distinct_tags,
    may_have_tags,
    extract_tags,
)
from moodtide.operators.cleaning import filter_key_countries, labelled_tweets
from moodtide.operators.latest import latest_dated_rows
from moodtide.operators.peaks import flag_peaks
from moodtide.operators.ranking import top_n, top_n_per_group


def tag_occurrences(tweets: DataFrame) -> DataFrame:
    """Explode hashtags into one row per ``tag`` occurrence. A tag used twice in a tweet counts twice."""
    return tweets.filter(may_have_tags()).withColumn(
        "tag", F.explode(extract_tags("hashtags"))
    )


def top_tags(tweets: DataFrame, count: int = 10) -> DataFrame:
    """Return the top tags by ``occurrences``, with the number of ``distinct_tweets`` that use each."""
    totals = (
        tag_occurrences(tweets)
        .groupBy("tag")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("tweet_id").alias("distinct_tweets"),
        )
    )
    return top_n(totals, count, F.desc("occurrences"), "tag").select(
        "tag", "position", "occurrences", "distinct_tweets"
    )


def top_tags_by_country(tweets: DataFrame, count: int = 10) -> DataFrame:
    """Return each key country's top tags in the cleaned tweets, with positive and negative occurrence counts."""
    totals = (
        tag_occurrences(labelled_tweets(filter_key_countries(tweets)))
        .groupBy("user_location", "tag")
        .agg(F.count("*").alias("occurrences"), *sentiment_counts())
    )
    ranked = top_n_per_group(
        totals, "user_location", count, F.desc("occurrences"), "tag"
    )
    return ranked.select(
        "user_location", "tag", "position", "occurrences", "positive", "negative"
    )


def rising_tags(tweets: DataFrame, count: int = 10) -> DataFrame:
    """Return each week's top tags by week-over-week increase in tweet count. Weeks start on Monday."""
    weekly = (
        latest_dated_rows(tweets, "hashtags")
        .select(
            F.trunc("date", "week").alias("week"),
            F.explode(extract_distinct_tags("hashtags")).alias("tag"),
        )
        .groupBy("week", "tag")
        .agg(F.count("*").alias("tweets"))
    )
    window = Window.partitionBy("tag").orderBy("week")
    is_consecutive = F.datediff("week", F.lag("week").over(window)) == 7
    gains = (
        weekly.withColumn(
            "previous_tweets",
            F.when(is_consecutive, F.lag("tweets").over(window)).otherwise(0),
        )
        .withColumn("gain", F.col("tweets") - F.col("previous_tweets"))
        .filter(F.col("gain") > 0)
    )
    ranked = top_n_per_group(gains, "week", count, F.desc("gain"), "tag")
    return ranked.select("week", "tag", "position", "tweets", "previous_tweets", "gain")


def top_tags_on_peak_days(tweets: DataFrame, count: int = 5) -> DataFrame:
    """Return the top tags by retweets for each retweet peak day. Tags are only parsed for those days."""
    latest = latest_dated_rows(tweets, "retweet_count", "hashtags")
    daily = latest.groupBy("date").agg(sum_or_zero("retweet_count").alias("retweets"))
    peak_days = flag_peaks(daily, "retweets").filter("is_peak").select("date")
    totals = (
        latest.join(
            F.broadcast(peak_days), "date", "left_semi"
        )  # At most one row per calendar day.
        .select(
            "date",
            "retweet_count",
            F.explode(extract_distinct_tags("hashtags")).alias("tag"),
        )
        .groupBy("date", "tag")
        .agg(
            F.count("*").alias("tweets"), sum_or_zero("retweet_count").alias("retweets")
        )
    )
    ranked = top_n_per_group(totals, "date", count, F.desc("retweets"), "tag")
    return ranked.select("date", "tag", "position", "tweets", "retweets")
