"""Unsupervised topic modelling of tweets with latent Dirichlet allocation (LDA)."""

import logging

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions.sampling import SEED, assign_fold
from moodtide.functions.text import tokenize
from moodtide.functions.times import parse_local_date
from moodtide.models.lda import TopicModel, to_bag_of_words
from moodtide.operators.cleaning import labelled_tweets
from moodtide.operators.features import Vocabulary, build_count_vectorizer
from moodtide.operators.latest import latest_rows
from moodtide.sources.tables import replace_table
from moodtide.workspace import Store, temporary_tables

log = logging.getLogger(__name__)

TOPICS = 20
TOPIC_TERMS = 10
TOPIC_VOCABULARY = 20_000

# Online LDA samples 10% of the tweets per iteration, so it makes about three passes over the dataset.
LDA_SETTINGS = {
    "maxIter": 30,
    "subsamplingRate": 0.1,
    "learningOffset": 4.0,
    "seed": SEED,
}

# Up to this many tweets, Spark ML's row-by-row inference takes only seconds.
LARGE_COLLECTION = 100_000

_PASSTHROUGH_COLUMNS = ("tweet_id", "date", "sentiment")


def find_topics(
    tweets: DataFrame,
    output: str,
    topics: int = TOPICS,
    vocabulary_size: int = TOPIC_VOCABULARY,
) -> DataFrame:
    """Return ``sentiment``, dominant ``topic`` and its ``terms`` for each tweet whose latest version passes cleaning.

    Writes three tables under ``output``: ``terms`` (top terms per topic), ``tweets`` (topic assignments) and ``daily``
    (counts per topic and sentiment). A tweet with none of the ``vocabulary_size`` most frequent terms has a null topic.
    """
    clean_df = labelled_tweets(
        latest_rows(
            tweets, "lang", "text", parse_local_date("created_at").alias("date")
        )
    )
    with temporary_tables(tweets.sparkSession) as store:
        texts_df = store(
            clean_df.select(
                *_PASSTHROUGH_COLUMNS, F.trim("text_clean").alias("text_clean")
            ),
            "texts",
        )
        terms = Vocabulary.learn(texts_df, vocabulary_size).terms
        features_df = build_count_vectorizer(terms, "features").transform(
            texts_df.withColumn("words", tokenize("text_clean"))
        )
        row_count = texts_df.count()
        if row_count:
            fit_lda = (
                _fit_lda_by_block if row_count > LARGE_COLLECTION else _fit_lda_by_row
            )
            weights, assignments_df = fit_lda(features_df, len(terms), topics, store)
            topic_terms = list(enumerate(_get_distinctive_terms(weights, terms)))
        else:
            topic_terms, assignments_df = [], texts_df.withColumn(
                "topic", F.lit(None).cast("int")
            )
        assignments_df = replace_table(
            assignments_df.select(*_PASSTHROUGH_COLUMNS, "topic"), f"{output}/tweets"
        )

    topic_terms = tweets.sparkSession.createDataFrame(
        topic_terms, "topic int, terms array<string>"
    )
    topic_terms = F.broadcast(
        replace_table(topic_terms, f"{output}/terms")
    )  # Safe to broadcast: one row per topic.
    replace_table(
        assignments_df.groupBy("topic", "date", "sentiment").agg(
            F.count("*").alias("tweets")
        ),
        f"{output}/daily",
    )
    log.info("Wrote %d topics and their daily sentiment to %s", topics, output)
    return assignments_df.join(topic_terms, "topic", "left").select(
        "tweet_id", "sentiment", "topic", "terms"
    )


def _fit_lda_by_row(
    counted: DataFrame, terms: int, topics: int, store: Store
) -> tuple[np.ndarray, DataFrame]:
    """Fit Spark ML's LDA and return the term-topic weight matrix and the tweets with their dominant ``topic``."""
    model = LDA(k=topics, **LDA_SETTINGS).fit(
        store(counted.select("features"), "term-counts")
    )
    distributions_df = model.transform(counted).withColumn(
        "shares", vector_to_array("topicDistribution")
    )
    max_share = F.array_max("shares")
    topic = F.when(max_share > 0, F.array_position("shares", max_share) - 1).cast("int")
    return model.topicsMatrix().toArray(), distributions_df.withColumn("topic", topic)


def _fit_lda_by_block(
    counted: DataFrame, terms: int, topics: int, store: Store
) -> tuple[np.ndarray, DataFrame]:
    """Block-wise version of ``_fit_lda_by_row``. Rows are sorted by mini-batch so each scan skips the other batches."""
    max_iter, learning_offset, seed = (
        LDA_SETTINGS[name] for name in ("maxIter", "learningOffset", "seed")
    )
    mini_batch = assign_fold(
        "tweet_id", round(1 / LDA_SETTINGS["subsamplingRate"])
    ).alias("part")
    bags_df = store(
        counted.select(
            *_PASSTHROUGH_COLUMNS, mini_batch, to_bag_of_words("features").alias("bag")
        ).sortWithinPartitions("part"),
        "bags",
    )
    model = TopicModel.learn(bags_df, terms, topics, max_iter, learning_offset, seed)
    return model.weights, bags_df.withColumn(
        "topic", model.best_topic(bags_df.sparkSession, "bag")
    )


def _get_distinctive_terms(weights: np.ndarray, terms: list[str]) -> list[list[str]]:
    """Return the terms that contribute most to each topic's KL divergence from the overall term distribution."""
    topic_probs = weights / weights.sum(axis=0)
    corpus_probs = weights.sum(axis=1, keepdims=True) / weights.sum()
    top_indices = np.argsort(
        -topic_probs * np.log(topic_probs / corpus_probs), axis=0, kind="stable"
    )[:TOPIC_TERMS]
    return [[terms[index] for index in term_indices] for term_indices in top_indices.T]
