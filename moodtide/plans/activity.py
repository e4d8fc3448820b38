"""Queries for anomalous activity across days, tweets, messages and accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.jobs.activity import analyse_activity
from moodtide.operators import engagement, spread
from moodtide.operators.accounts import account_behaviour
from moodtide.operators.claims import false_claim_spread
from moodtide.operators.coordination import coordinated_messages
from moodtide.sources.tables import load_table, table_path
from moodtide.workspace import new_scratch_path


def interaction_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days with abnormally high retweet, like or reply counts."""
    return engagement.abnormal_interaction_days(load_table(spark, data_dir, "tweets"))


def discussion_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive days with abnormally high tweet volume."""
    return engagement.bursts(load_table(spark, data_dir, "tweets"))


def viral_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return original tweets with abnormally high retweet counts for their day."""
    return engagement.viral_originals(load_table(spark, data_dir, "tweets"))


def message_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return widely reposted or copied messages with their first tweet, account and tweet counts, and date range."""
    return spread.widely_shared_messages(load_table(spark, data_dir, "tweets"))


def message_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily new accounts and their audience size for each widely shared message."""
    return spread.cascades(load_table(spark, data_dir, "tweets"))


def user_behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tweet volume, posting frequency, engagement and audience features for each account."""
    return account_behaviour(load_table(spark, data_dir, "tweets"))


def misinformation_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match widely shared messages to known false claims and track each claim's daily spread across accounts."""
    return false_claim_spread(
        load_table(spark, data_dir, "tweets"),
        load_table(spark, data_dir, "false_claims"),
    )


def coordinated_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag widely shared messages whose accounts repeatedly co-post. A flagged message is suspect, not proven false."""
    return coordinated_messages(load_table(spark, data_dir, "tweets"))


def run_activity_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest exports with author, likes and fetch time, analyse activity, and return each tweet's latest state."""
    outputs = analyse_activity(
        spark, table_path(data_dir, "export_files"), new_scratch_path(spark, "activity")
    )
    latest = F.max_by(
        F.struct("user_id", "user_name", "retweet_count", "like_count", "collected_at"),
        "collected_at",
    )
    tweets = (
        outputs["fetches"]
        .groupBy("tweet_id")
        .agg(latest.alias("last"), F.count("*").alias("fetches"))
    )
    flagged = tweets.join(
        outputs["viral_tweets"].select("tweet_id", "threshold"), "tweet_id", "left"
    )
    return flagged.select(
        "tweet_id",
        "last.*",
        "fetches",
        F.col("threshold").isNotNull().alias("is_viral"),
    )
