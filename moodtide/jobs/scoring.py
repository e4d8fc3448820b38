"""Batch scoring of stored tweets with a saved model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions.columns import sentiment_counts
from moodtide.functions.times import parse_local_date
from moodtide.models.classifier import PROBABILITY_COLUMNS, Classifier
from moodtide.operators.cleaning import labelled_tweets
from moodtide.sources.schemas import get_lineage_columns
from moodtide.sources.tables import replace_table


def score_tweets(tweets: DataFrame, model_path: str, output: str) -> DataFrame:
    """Write the ``predicted`` class and class probabilities for each clean tweet.

    The input does not need labels. The keyword-based ``sentiment`` is added only for comparison.
    """
    scored_df = Classifier.load(tweets.sparkSession, model_path).score(
        labelled_tweets(tweets)
    )
    columns = [
        *get_lineage_columns(tweets),
        "tweet_id",
        "sentiment",
        "predicted",
        *PROBABILITY_COLUMNS,
    ]
    return replace_table(scored_df.select(*columns), output)


def score_by_day(labelled_df: DataFrame, model_path: str, output: str) -> DataFrame:
    """Write daily counts of each predicted class and of predictions that match their label (``agreeing``)."""
    scored_df = Classifier.load(labelled_df.sparkSession, model_path).score(labelled_df)
    daily_counts = scored_df.groupBy(parse_local_date("created_at").alias("date")).agg(
        F.count("*").alias("tweets"),
        *sentiment_counts("predicted"),
        F.count_if(F.col("predicted") == F.col("sentiment")).alias("agreeing"),
    )
    return replace_table(daily_counts, output)
