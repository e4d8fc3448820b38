"""Queries for model training, persistence and scoring."""

from pyspark.sql import DataFrame, SparkSession

from moodtide.functions.lexicon import SENTIMENT_KEYWORDS
from moodtide.jobs.scoring import score_by_day, score_tweets
from moodtide.jobs.topics import find_topics
from moodtide.jobs.training import (
    Tested,
    TrainingSettings,
    learn,
    train_and_test,
    train_word_vectors,
)
from moodtide.jobs.tuning import tune_and_test
from moodtide.jobs.workflow import Workflow
from moodtide.models import methods
from moodtide.models.classifier import PROBABILITY_COLUMNS
from moodtide.models.embeddings import nearest_terms
from moodtide.models.examples import keyword_examples, stored_label_examples
from moodtide.operators.records import type_records
from moodtide.sources.tables import load_table, table_path
from moodtide.workspace import new_scratch_path


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save a logistic regression on word counts; return predictions for all cleaned tweets."""
    result = _train(
        keyword_examples(load_table(spark, data_dir, "tweets")), TrainingSettings()
    )
    return result.all_predictions().select(
        "tweet_id", "sentiment", "split", "label", "prediction"
    )


def train_tfidf_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save a logistic regression on TF-IDF features; return scores for all cleaned tweets."""
    return _train_alternative(
        keyword_examples(load_table(spark, data_dir, "tweets")), methods.tfidf
    )


def train_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save a random forest on word counts; return scores for all cleaned tweets."""
    return _train_alternative(
        keyword_examples(load_table(spark, data_dir, "tweets")), methods.forest
    )


def train_behaviour_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on stored labels with text, engagement and audience features; return scores for all labelled tweets."""
    tweets = load_table(spark, data_dir, "tweets")
    predictions = load_table(spark, data_dir, "predictions")
    return _train_alternative(
        stored_label_examples(tweets, predictions), methods.words_and_behaviour
    )


def tune_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune regularization by cross-validated macro F1, then refit, evaluate and save the best model."""
    return tune_and_test(
        keyword_examples(load_table(spark, data_dir, "tweets")),
        new_scratch_path(spark, "tuned-model"),
    )


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unsupervised 20-topic model on the text and assign each tweet its dominant topic."""
    return find_topics(
        load_table(spark, data_dir, "tweets"), new_scratch_path(spark, "topics")
    )


def model_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word-count classifier's ten highest-weighted terms for each sentiment."""
    return learn(
        keyword_examples(load_table(spark, data_dir, "tweets"))
    ).classifier.top_terms(spark)


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier on the stored tweets, then reload it to score the incoming export rows."""
    output_dir = new_scratch_path(spark, "scoring")
    learn(keyword_examples(load_table(spark, data_dir, "tweets"))).classifier.save(
        f"{output_dir}/model"
    )
    incoming_tweets = type_records(load_table(spark, data_dir, "export_rows"))
    return score_tweets(incoming_tweets, f"{output_dir}/model", f"{output_dir}/scores")


def predicted_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all cleaned tweets with a saved classifier and count its predictions per day."""
    output_dir = new_scratch_path(spark, "scoring")
    result = learn(
        keyword_examples(load_table(spark, data_dir, "tweets"), "created_at")
    )
    result.classifier.save(f"{output_dir}/model")
    return score_by_day(result.examples, f"{output_dir}/model", f"{output_dir}/daily")


def train_word_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save word embeddings for terms that occur at least five times."""
    return train_word_vectors(
        load_table(spark, data_dir, "tweets"), new_scratch_path(spark, "word-vectors")
    )


def keyword_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sentiment keyword's ten nearest neighbours in embedding space, as candidates for the lexicon."""
    keywords = [word for words in SENTIMENT_KEYWORDS.values() for word in words]
    return nearest_terms(
        train_word_embeddings(spark, data_dir), keywords
    ).withColumnRenamed("word", "keyword")


def run_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, training, evaluation and reporting, then count rows per sentiment in the stage outputs."""
    workflow = Workflow(
        spark, table_path(data_dir, "export_files"), new_scratch_path(spark, "workflow")
    )
    workflow.run()
    return workflow.row_counts()


def _train(examples: DataFrame, settings: TrainingSettings) -> Tested:
    output_dir = new_scratch_path(examples.sparkSession, "training")
    return train_and_test(
        examples, f"{output_dir}/model", f"{output_dir}/predictions", settings
    )


def _train_alternative(examples: DataFrame, method: methods.Method) -> DataFrame:
    result = _train(examples, TrainingSettings(method, curves=True))
    predictions = result.classifier.with_names(result.all_predictions())
    return predictions.select(
        "tweet_id", "sentiment", "split", "predicted", *PROBABILITY_COLUMNS
    )
