"""Keyword sentiment trends over the full dataset. Window functions only run on daily or monthly aggregates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.columns import sentiment_counts
from moodtide.functions.times import parse_local_date
from moodtide.operators.cleaning import (
    filter_valid_dates,
    filter_key_countries,
    labelled_tweets,
)

ROLLING_DAYS = 7


def monthly_sentiment_by_language(tweets: DataFrame) -> DataFrame:
    """Return sentiment counts and ``net_sentiment`` (-1 to 1) per month and language; undated rows get a null month."""
    month = F.trunc(parse_local_date("created_at"), "month").alias("month")
    counts = labelled_tweets(tweets).groupBy(month, "lang").agg(*sentiment_counts())
    return counts.withColumn("net_sentiment", _net_sentiment())


def monthly_sentiment_by_country(tweets: DataFrame) -> DataFrame:
    """Return ``net_sentiment`` per key country and month, along with the previous calendar month's value."""
    monthly = (
        labelled_tweets(filter_valid_dates(filter_key_countries(tweets)))
        .groupBy("user_location", F.trunc("date", "month").alias("month"))
        .agg(*sentiment_counts())
        .select(
            "user_location",
            "month",
            _total_tweets().alias("tweets"),
            _net_sentiment().alias("net_sentiment"),
        )
    )
    window = Window.partitionBy("user_location").orderBy("month")
    is_consecutive = F.lag("month").over(window) == F.add_months("month", -1)
    return monthly.withColumn(
        "previous_net", F.when(is_consecutive, F.lag("net_sentiment").over(window))
    )


def rolling_sentiment(tweets: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Return daily tweet counts and rolling sentiment shares over the last ``days``, filling in missing dates."""
    daily = (
        labelled_tweets(filter_valid_dates(tweets))
        .groupBy("date")
        .agg(*sentiment_counts())
    )
    gap_filled = _fill_missing_dates(
        daily.select("date", _total_tweets().alias("tweets"), "positive", "negative")
    )
    window = Window.orderBy("date").rowsBetween(1 - days, 0)
    rolling_tweets = F.sum("tweets").over(window)
    return gap_filled.select(
        "date",
        "tweets",
        rolling_tweets.alias(f"tweets_{days}d"),
        F.try_divide(F.sum("positive").over(window), rolling_tweets).alias(
            f"positive_share_{days}d"
        ),
        F.try_divide(F.sum("negative").over(window), rolling_tweets).alias(
            f"negative_share_{days}d"
        ),
    )


def _fill_missing_dates(daily: DataFrame) -> DataFrame:
    """Add a zero-filled row for every missing date between the first and last dates."""
    epoch_day = F.unix_date("date")
    span_end = F.coalesce(F.lead(epoch_day).over(Window.orderBy("date")) - 1, epoch_day)
    spans = daily.withColumn("span", F.sequence(epoch_day, span_end))
    count_cols = [name for name in daily.columns if name != "date"]
    return spans.select(
        *count_cols, F.posexplode("span").alias("offset", "day")
    ).select(
        F.date_from_unix_date("day").alias("date"),
        *[
            F.when(F.col("offset") == 0, F.col(name)).otherwise(0).alias(name)
            for name in count_cols
        ],
    )


def _total_tweets() -> Column:
    return F.col("positive") + F.col("negative") + F.col("neutral")


def _net_sentiment() -> Column:
    return (F.col("positive") - F.col("negative")) / _total_tweets()
