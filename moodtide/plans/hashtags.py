"""Hashtag queries over the full tweet dataset."""

from pyspark.sql import DataFrame, SparkSession

from moodtide.operators import hashtags
from moodtide.operators.tag_pairs import frequent_tag_pairs
from moodtide.sources.tables import load_table


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tag occurrence."""
    return hashtags.tag_occurrences(load_table(spark, data_dir, "tweets")).select(
        "tweet_id", "tag"
    )


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent tags."""
    return hashtags.top_tags(load_table(spark, data_dir, "tweets"))


def country_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent tags per key country, with their sentiment counts."""
    return hashtags.top_tags_by_country(load_table(spark, data_dir, "tweets"))


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten tags with the largest week-over-week increase in tweets for each week."""
    return hashtags.rising_tags(load_table(spark, data_dir, "tweets"))


def peak_day_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five tags with the most retweets on each peak day."""
    return hashtags.top_tags_on_peak_days(load_table(spark, data_dir, "tweets"))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequently co-occurring tag pairs with their lift."""
    return frequent_tag_pairs(load_table(spark, data_dir, "tweets"))
