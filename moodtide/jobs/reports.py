"""Reports on the output of other jobs: model quality, public opinion and storage usage."""

import logging
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.columns import sum_or_zero
from moodtide.operators import metrics, storage, trends
from moodtide.operators.charts import ChartTables, build_chart_tables
from moodtide.sources.listing import list_files
from moodtide.sources.tables import read_table, replace_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """The written quality ``report``, the number of predictions evaluated, and the class name for each label."""

    report: DataFrame
    rows: int
    class_names: dict[float, str]


@dataclass(frozen=True)
class Trends:
    """The written ``reports`` and ``charts``, the number of joined rows, and the retweet threshold for a peak."""

    reports: trends.OpinionReports
    charts: ChartTables
    rows: int
    peak_threshold: float | None


def evaluate_predictions(
    spark: SparkSession, predictions_path: str, output: str
) -> Evaluation:
    """Write overall metrics, per-class metrics and the confusion matrix, and return the report ordered by label."""
    predictions = read_table(
        spark, predictions_path, required=["label", "prediction", "sentiment"]
    )
    report = replace_table(
        metrics.quality_report(metrics.confusion_counts(predictions)), output
    )
    summary = report.filter(F.col("metric").isin("rows", "recall")).collect()
    row_count = next(int(row.value) for row in summary if row.metric == "rows")
    class_names = dict(
        sorted((row.label, row.name) for row in summary if row.metric == "recall")
    )
    log.info(
        "Evaluated %d predictions into %s; classes are %s",
        row_count,
        output,
        class_names,
    )
    return Evaluation(report.orderBy(*metrics.REPORT_ORDER), row_count, class_names)


def report_trends(
    spark: SparkSession, predictions_path: str, tweets_path: str, output: str
) -> Trends:
    """Write the ``daily``, ``country``, ``hashtag`` and ``engagement`` opinion reports and their ``charts``."""
    predictions = read_table(
        spark, predictions_path, required=["tweet_id", "sentiment"]
    )
    tweets = read_table(
        spark, tweets_path, required=["tweet_id", *trends.TWEET_DETAILS]
    )
    reports = _write_tables(trends.opinion_reports(predictions, tweets), output)
    charts = _write_tables(build_chart_tables(reports), f"{output}/charts")
    row_count = reports.daily.agg(sum_or_zero("pairs")).first()[0]
    threshold = reports.engagement.agg(F.max("threshold")).first()[0]
    log.info(
        "Wrote reports on %d paired rows to %s; the peak threshold is %s",
        row_count,
        output,
        threshold,
    )
    return Trends(reports, charts, row_count, threshold)


def audit_folders(
    spark: SparkSession,
    raw_dir: str,
    processed_dir: str,
    raw_suffixes: storage.Suffixes = storage.COMPRESSED_SUFFIXES,
) -> DataFrame:
    """Compare two directory trees by file count and size in bytes. A missing directory is treated as empty."""
    raw_files = storage.data_files(list_files(spark, raw_dir), raw_suffixes)
    return storage.size_reduction(
        raw_files, storage.data_files(list_files(spark, processed_dir))
    )


def _write_tables[Tables](tables: Tables, output: str) -> Tables:
    """Overwrite a subdirectory named after each DataFrame field of a dataclass, and return the tables as read back."""
    names = [field.name for field in fields(tables)]
    return type(tables)(
        *[replace_table(getattr(tables, name), f"{output}/{name}") for name in names]
    )
