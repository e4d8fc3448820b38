"""Evaluation metrics and coverage checks for stored predictions."""

from pyspark.sql import DataFrame, SparkSession

from moodtide.jobs.reports import evaluate_predictions
from moodtide.operators import audits, metrics
from moodtide.sources.tables import load_table, table_path
from moodtide.workspace import new_scratch_path


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the evaluation report (overall and per-class metrics, confusion matrix) in long format."""
    return evaluate_predictions(
        spark,
        table_path(data_dir, "predictions"),
        new_scratch_path(spark, "evaluation"),
    ).report


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each pair of true and predicted classes, including zero counts."""
    return metrics.confusion_cells(_confusion_counts(spark, data_dir)).orderBy(
        "label", "predicted"
    )


def metrics_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, support, precision, recall and F1 of each class."""
    return metrics.class_scores(_confusion_counts(spark, data_dir)).orderBy("label")


def macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro-averaged precision, recall and F1, plus the majority-class baseline accuracy."""
    return metrics.summary_scores(_confusion_counts(spark, data_dir)).select(
        *metrics.MACRO_SCORES
    )


def auc_pr_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the precision-recall curve for each class."""
    return metrics.area_under_precision_recall(
        load_table(spark, data_dir, "predictions")
    )


def metrics_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per language and class."""
    predictions = load_table(spark, data_dir, "predictions")
    tweets = load_table(spark, data_dir, "tweets")
    return metrics.class_scores_by_language(predictions, tweets)


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unscored tweets and orphan predictions, and measure the join fan-out caused by duplicate IDs."""
    return audits.coverage(
        load_table(spark, data_dir, "predictions"),
        load_table(spark, data_dir, "tweets"),
    )


def _confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(load_table(spark, data_dir, "predictions"))
