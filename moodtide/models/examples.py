"""Build training examples with ``tweet_id``, ``text_clean`` and the target label ``sentiment``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions.lexicon import SENTIMENTS
from moodtide.operators.cleaning import clean_tweets, labelled_tweets
from moodtide.operators.latest import latest_rows

ENGAGEMENT_COUNTS = ("retweet_count", "like_count", "reply_count", "user_followers")
BEHAVIOUR_COLUMNS = (*ENGAGEMENT_COUNTS, "user_verified")


def keyword_examples(tweets: DataFrame, *extra_cols: str) -> DataFrame:
    """Return all clean tweets, including duplicates, with their keyword sentiment label and ``extra_cols``."""
    return labelled_tweets(tweets).select(
        "tweet_id", "text_clean", "sentiment", *extra_cols
    )


def stored_label_examples(tweets: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return each labelled tweet's latest record, if it passes cleaning, with its engagement and audience columns.

    Only the ground-truth label is read from ``predictions``. If a tweet has several, the first alphabetically is used.
    """
    valid_predictions = predictions.filter(F.col("sentiment").isin(*SENTIMENTS))
    labels = valid_predictions.groupBy("tweet_id").agg(
        F.min("sentiment").alias("sentiment")
    )
    labelled = latest_rows(tweets, "lang", "text", *BEHAVIOUR_COLUMNS).join(
        labels, "tweet_id"
    )
    return clean_tweets(labelled).select(
        "tweet_id", "text_clean", "sentiment", *BEHAVIOUR_COLUMNS
    )
