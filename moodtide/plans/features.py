"""Feature engineering steps that prepare clean tweets for a classifier, each exposed as a table for inspection."""

from pyspark.sql import DataFrame, SparkSession

from moodtide.functions.sampling import in_sample, assign_split
from moodtide.functions.text import tokenize
from moodtide.operators import features
from moodtide.operators.cleaning import clean_tweets, labelled_tweets
from moodtide.sources.tables import load_table


def sample_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 0.5% sample of the clean tweets, selected by id."""
    sampled = load_table(spark, data_dir, "tweets").filter(in_sample("tweet_id"))
    return clean_tweets(sampled).select("tweet_id", "lang", "text_clean")


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign clean tweets to a deterministic 80/20 train/test split, keeping all rows of a tweet in the same split."""
    return _load_clean_tweets(spark, data_dir).select(
        "tweet_id", "lang", assign_split("tweet_id").alias("split")
    )


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each clean tweet into the tokens used by the classifier."""
    return _load_clean_tweets(spark, data_dir).select(
        "tweet_id", tokenize("text_clean").alias("words")
    )


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most frequent terms that occur in at least five clean tweets."""
    return features.vocabulary(_load_clean_tweets(spark, data_dir))


def count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each clean tweet as sparse term counts over the vocabulary."""
    return features.term_counts(_load_clean_tweets(spark, data_dir))


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each vocabulary term in each clean tweet."""
    return features.tfidf_weights(_load_clean_tweets(spark, data_dir))


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label index, tweet count and share of each keyword-based sentiment class."""
    return features.index_classes(
        labelled_tweets(load_table(spark, data_dir, "tweets"))
    )


def _load_clean_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_tweets(load_table(spark, data_dir, "tweets"))
