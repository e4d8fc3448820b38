"""Queries over the mention and reply graphs."""

from pyspark.sql import DataFrame, SparkSession

from moodtide.operators import network
from moodtide.sources.tables import load_table


def influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each account in the graph of mentions and retweets."""
    return network.account_influence(load_table(spark, data_dir, "tweets"))


def mention_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the mutual-mention graph."""
    return network.find_mention_circles(load_table(spark, data_dir, "tweets"))


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the thread root, reply depth and thread size for each tweet."""
    return network.resolve_reply_threads(load_table(spark, data_dir, "tweets"))
