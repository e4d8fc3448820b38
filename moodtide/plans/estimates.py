"""Single-pass approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from moodtide.operators import estimates
from moodtide.sources.tables import load_table


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active accounts per day and over a trailing seven-day window."""
    return estimates.estimate_active_accounts(load_table(spark, data_dir, "tweets"))


def approx_retweet_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of retweets per language and sentiment."""
    return estimates.estimate_retweet_quantiles(load_table(spark, data_dir, "tweets"))


def approx_frequent_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tags that account for at least 0.5% of all occurrences, with estimated counts."""
    return estimates.estimate_frequent_tags(load_table(spark, data_dir, "tweets"))


def sampled_sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sentiment shares per language from a 10% sample, with margins of error."""
    return estimates.estimate_sentiment_shares(load_table(spark, data_dir, "tweets"))
