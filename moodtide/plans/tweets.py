"""Tweet cleaning, labelling, location and timestamp normalization, and audits of the underlying rules."""

from pyspark.sql import DataFrame, SparkSession

from moodtide.functions.labels import country
from moodtide.functions.times import parse_utc_timestamp, parse_local_date
from moodtide.operators import audits
from moodtide.operators.cleaning import clean_tweets, labelled_tweets
from moodtide.operators.latest import fetch_history
from moodtide.operators.rules import label_with_rules, locate_with_rules
from moodtide.sources.tables import load_table


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter tweets to the five target languages and strip URLs, mentions and unsupported characters."""
    return clean_tweets(load_table(spark, data_dir, "tweets")).select(
        "tweet_id", "lang", "text_clean"
    )


def label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cleaned tweet with its keyword sentiment."""
    return labelled_tweets(load_table(spark, data_dir, "tweets")).select(
        "tweet_id", "lang", "sentiment"
    )


def normalize_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row's free-text location to a target country, or "Other" if none matches."""
    return load_table(spark, data_dir, "tweets").select(
        "tweet_id", "location", country().alias("user_location")
    )


def normalize_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``created_at`` into a local date and a UTC timestamp; unparseable values become null."""
    time_columns = {
        "date": parse_local_date("created_at"),
        "created_utc": parse_utc_timestamp("created_at"),
    }
    return (
        load_table(spark, data_dir, "tweets")
        .select("tweet_id", "created_at")
        .withColumns(time_columns)
    )


def latest_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each tweet, with its fetch count and stored row count."""
    return fetch_history(load_table(spark, data_dir, "tweets"))


def label_by_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned tweet's sentiment and the applied rule ID, using a user-defined keyword table."""
    return label_with_rules(
        load_table(spark, data_dir, "tweets"),
        load_table(spark, data_dir, "sentiment_rules"),
    )


def locate_by_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's country and the applied rule ID, using a user-defined location table."""
    return locate_with_rules(
        load_table(spark, data_dir, "tweets"),
        load_table(spark, data_dir, "place_rules"),
    )


def language_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per language code before and after cleaning."""
    return audits.languages(load_table(spark, data_dir, "tweets"))


def keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows matching each sentiment keyword per language, both as a substring and as a whole word."""
    return audits.sentiment_keyword_hits(load_table(spark, data_dir, "tweets"))


def unmatched_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 locations that match no country keyword, ranked by distinct user count."""
    return audits.top_unmatched_locations(load_table(spark, data_dir, "tweets"))
