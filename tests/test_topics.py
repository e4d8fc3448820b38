"""Tests for blockwise topic inference against Spark ML's LDA and known topics. All texts are synthetic."""

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from moodtide.jobs import topics
from moodtide.models.lda import TopicModel, to_bag_of_words
from tests.builders import build_dataframe, tweet
from tests.compare import assert_same_rows


def test_blockwise_topic_assignment_matches_spark_ml(spark):
    rng = np.random.default_rng(0)
    documents = [
        20 * (i % 3) + rng.integers(25, size=rng.integers(5, 40)) for i in range(300)
    ]
    vectors = [
        (Vectors.sparse(65, *np.unique(term_ids, return_counts=True)),)
        for term_ids in documents
    ]
    term_counts_df = spark.createDataFrame(vectors, ["features"])
    spark_model = LDA(
        k=3, maxIter=5, subsamplingRate=1.0, learningOffset=1.0, seed=1
    ).fit(term_counts_df)
    model = TopicModel(
        spark_model.topicsMatrix().toArray(),
        spark_model.estimatedDocConcentration().toArray(),
    )
    predictions = (
        spark_model.transform(term_counts_df)
        .select(
            "topicDistribution", model.best_topic(spark, to_bag_of_words("features"))
        )
        .collect()
    )
    assert all(
        distribution[best_topic] > max(distribution) - 0.02
        for distribution, best_topic in predictions
    )


def test_blockwise_training_on_large_corpus_uses_every_tweet(
    spark, tmp_path, monkeypatch
):
    processed_ids = []
    original_totals = TopicModel._totals

    def spy_totals(model, df):
        processed_ids.extend(row.tweet_id for row in df.select("tweet_id").collect())
        return original_totals(model, df)

    monkeypatch.setattr(TopicModel, "_totals", spy_totals)
    monkeypatch.setattr(topics, "LARGE_COLLECTION", 100)
    vocabularies = [[f"{prefix}{i}" for i in range(10)] for prefix in ("crop", "ball")]
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice(vocabularies[i % 2], 6)) for i in range(400)] + [
        "unheard",
        "!!!",
    ]
    topics_df = topics.find_topics(
        build_dataframe(spark, "tweets", map(tweet, range(402), texts)),
        str(tmp_path),
        topics=2,
    )
    topic_terms_df = topics_df.select(
        F.when(F.col("tweet_id") < 400, F.col("tweet_id") % 2), F.sort_array("terms")
    )
    assert_same_rows(
        topic_terms_df.distinct(), [*enumerate(vocabularies), (None, None)]
    )
    assert sorted(processed_ids) == sorted([*range(402)] * 3)
