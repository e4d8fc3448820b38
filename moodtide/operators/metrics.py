"""Classifier evaluation metrics, computed from rows with ``label`` and ``prediction``.

One aggregation reduces the rows to confusion counts; all later steps process only a few rows per class. Classes are
the values that occur as labels. A value that only occurs as a prediction is not a class and counts as incorrect.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.columns import ratio_or_zero, sum_or_zero
from moodtide.operators.latest import latest_rows
from moodtide.operators.ranking import running_totals

CLASS_SCORES = ("precision", "recall", "f1")
OVERALL_SCORES = (
    "rows",
    "accuracy",
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
)
MACRO_SCORES = (
    "classes",
    "macro_precision",
    "macro_recall",
    "macro_f1",
    "baseline_accuracy",
)
REPORT_ORDER = ("label", "predicted", "metric")


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Count ``rows`` per ``label``, stored ``sentiment`` and ``prediction``, as input for the reports below."""
    return predictions.groupBy("label", "sentiment", "prediction").agg(
        F.count("*").alias("rows")
    )


def class_scores(counts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return ``name``, ``support``, ``predicted``, ``correct``, ``precision``, ``recall`` and ``f1`` per class."""
    exploded = counts.select(
        *within,
        "sentiment",
        "rows",
        (F.col("label") == F.col("prediction")).alias("is_correct"),
        F.posexplode(F.array("label", "prediction")).alias("role", "class"),
    )
    is_label = F.col("role") == 0
    totals = exploded.groupBy(*within, F.col("class").alias("label")).agg(
        F.min(F.when(is_label, F.col("sentiment"))).alias("name"),
        sum_or_zero(F.when(is_label, F.col("rows"))).alias("support"),
        sum_or_zero(F.when(~is_label, F.col("rows"))).alias("predicted"),
        sum_or_zero(F.when(is_label & F.col("is_correct"), F.col("rows"))).alias(
            "correct"
        ),
    )
    return totals.filter(F.col("support") > 0).withColumns(
        {
            "precision": ratio_or_zero("correct", "predicted"),
            "recall": ratio_or_zero("correct", "support"),
            "f1": ratio_or_zero(
                2 * F.col("correct"), F.col("support") + F.col("predicted")
            ),
        }
    )


def summary_scores(counts: DataFrame) -> DataFrame:
    """Return a single row with the ``OVERALL_SCORES`` and the ``MACRO_SCORES``.

    Weighted scores weight each class by its support; macro scores weight all classes equally. The baseline always
    predicts the majority class.
    """
    total = sum_or_zero("support")
    return class_scores(counts).agg(
        total.alias("rows"),
        F.try_divide(F.sum("correct"), total).alias("accuracy"),
        *[
            F.try_divide(F.sum(F.col(name) * F.col("support")), total).alias(
                f"weighted_{name}"
            )
            for name in CLASS_SCORES
        ],
        F.count("*").alias("classes"),
        *[F.avg(name).alias(f"macro_{name}") for name in CLASS_SCORES],
        F.try_divide(F.max("support"), F.sum("support")).alias("baseline_accuracy"),
    )


def confusion_cells(counts: DataFrame) -> DataFrame:
    """Return the confusion matrix in long format, including zeros: ``label``, ``name``, ``predicted`` and ``rows``."""
    matrix_rows = (
        counts.groupBy("label")
        .agg(
            F.min("sentiment").alias("name"),
            F.collect_list(F.struct("prediction", "rows")).alias("cells"),
        )
        .withColumn("classes", F.collect_list("label").over(Window.partitionBy()))
    )
    matching_cells = F.filter(
        "cells", lambda cell: cell["prediction"] == F.col("predicted")
    )
    row_count = F.aggregate(
        matching_cells, F.lit(0).cast("bigint"), lambda acc, cell: acc + cell["rows"]
    )
    return matrix_rows.withColumn("predicted", F.explode("classes")).select(
        "label", "name", "predicted", row_count.alias("rows")
    )


def quality_report(counts: DataFrame) -> DataFrame:
    """Combine overall scores, class scores and the confusion matrix into one row per metric, ordered by label."""
    overall = summary_scores(counts).unpivot(
        [], list(OVERALL_SCORES), "metric", "value"
    )
    by_class = class_scores(counts).unpivot(
        ["label", "name"], list(CLASS_SCORES), "metric", "value"
    )
    matrix = confusion_cells(counts).select(
        F.lit("confusion").alias("metric"),
        "label",
        "predicted",
        "name",
        F.col("rows").cast("double").alias("value"),
    )
    metrics = matrix.unionByName(overall, allowMissingColumns=True).unionByName(
        by_class, allowMissingColumns=True
    )
    return metrics.orderBy(*REPORT_ORDER)


def class_scores_by_language(predictions: DataFrame, tweets: DataFrame) -> DataFrame:
    """Return ``class_scores`` by the language of each tweet's latest fetch. Both join sides are pre-aggregated."""
    tweet_counts = predictions.groupBy(
        "tweet_id", "label", "sentiment", "prediction"
    ).agg(F.count("*").alias("rows"))
    counts = (
        tweet_counts.join(latest_rows(tweets, "lang"), "tweet_id")
        .groupBy("lang", "label", "sentiment", "prediction")
        .agg(F.sum("rows").alias("rows"))
    )
    return class_scores(counts, within=["lang"]).drop("name")


def precision_recall_curves(predictions: DataFrame) -> DataFrame:
    """Return a one-vs-rest curve per class, with one point per distinct score in ``probability``, highest first.

    Rows with tied scores share a point. ``rows`` and ``positives`` count those at the point's ``score``;
    ``running_rows`` and ``running_positives`` count those at or above it.
    """
    scores = predictions.select(
        F.col("label").alias("actual"),
        F.posexplode("probability").alias("class", "score"),
    )
    points = (
        scores.filter(F.col("score").isNotNull() & ~F.isnan("score"))
        .groupBy(F.col("class").cast("double").alias("label"), "score")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("actual") == F.col("class")).alias("positives"),
        )
    )
    return running_totals(points, "label", F.desc("score"), ["rows", "positives"])


def area_under_precision_recall(predictions: DataFrame) -> DataFrame:
    """Compute the exact, unbinned area under each class's curve as ``auc_pr``; null for a class with no scored rows."""
    precision = F.col("running_positives") / F.col("running_rows")
    previous = F.coalesce(
        F.try_divide(
            _exclusive_running_total("positives"), _exclusive_running_total("rows")
        ),
        precision,
    )
    areas = (
        precision_recall_curves(predictions)
        .groupBy("label")
        .agg(
            F.sum("rows").alias("scored_rows"),
            F.sum("positives").alias("positives"),
            F.try_divide(
                F.sum(F.col("positives") * (previous + precision) / 2),
                F.sum("positives"),
            ).alias("auc_pr"),
        )
    )
    return (
        predictions.select("label")
        .distinct()
        .join(areas, "label", "left")
        .fillna(0, ["scored_rows", "positives"])
    )


def _exclusive_running_total(value_col: str) -> Column:
    return F.col(f"running_{value_col}") - F.col(value_col)
