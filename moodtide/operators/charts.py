"""Pivot, order and label the opinion reports for charting."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.columns import sum_or_zero
from moodtide.functions.lexicon import COUNTRY_KEYWORDS, SENTIMENTS
from moodtide.operators.ranking import top_n
from moodtide.operators.trends import OpinionReports, strongest_peaks

_ITEM_COLUMNS = {
    "daily": "date",
    "country": "user_location",
    "hashtag": "hashtag",
    "engagement": "date",
}
_VALUE_COLUMNS = (*SENTIMENTS, "interactions", "threshold", "is_peak", "peak_label")


@dataclass(frozen=True)
class ChartTables:
    """One table per chart, with a 1-based ``position``, and the strongest ``peaks`` with their labels."""

    daily: DataFrame
    country: DataFrame
    hashtag: DataFrame
    engagement: DataFrame
    peaks: DataFrame

    def stacked(self) -> DataFrame:
        """Union the four chart tables, keyed by ``chart``, ``position`` and ``item``. Missing columns are null."""
        charts = [
            getattr(self, name).withColumns(
                {"chart": F.lit(name), "item": F.col(item_col).cast("string")}
            )
            for name, item_col in _ITEM_COLUMNS.items()
        ]
        combined = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), charts
        )
        return combined.select("chart", "position", "item", *_VALUE_COLUMNS)


def build_chart_tables(reports: OpinionReports) -> ChartTables:
    """Reshape the reports into chart tables.

    The reports have only a few rows per day, key country or top hashtag, so a single-partition window is safe.
    """
    date_rank = F.row_number().over(Window.orderBy("date"))
    countries = reports.country.groupBy("user_location").agg(
        *_sum_by_sentiment("pairs"), F.sum("pairs").alias("total")
    )
    peaks = strongest_peaks(reports.engagement)
    peak_labels = peaks.select("date", F.col("day_label").alias("peak_label"))
    return ChartTables(
        daily=reports.daily.groupBy("date")
        .agg(*_sum_by_sentiment("pairs"))
        .withColumn("position", date_rank),
        country=top_n(
            countries, len(COUNTRY_KEYWORDS), F.desc("total"), "user_location"
        ),
        hashtag=reports.hashtag.groupBy("hashtag", "position")
        .agg(*_sum_by_sentiment("occurrences"))
        .orderBy("position"),
        engagement=reports.engagement.join(peak_labels, "date", "left").withColumn(
            "position", date_rank
        ),
        peaks=peaks,
    )


def _sum_by_sentiment(value_col: str) -> list[Column]:
    return [
        sum_or_zero(F.when(F.col("sentiment") == name, F.col(value_col))).alias(name)
        for name in SENTIMENTS
    ]
