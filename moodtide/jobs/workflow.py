"""End-to-end pipeline from raw exports to sentiment reports.

Stages communicate only through files, so a run can be repeated or resumed from a later stage using existing output.
"""

import logging
import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.errors import InputError
from moodtide.functions.columns import sum_or_zero
from moodtide.jobs.ingest import ingest_exports
from moodtide.jobs.reports import evaluate_predictions, report_trends
from moodtide.jobs.training import TrainingSettings, train_and_test
from moodtide.models.examples import keyword_examples
from moodtide.sources.tables import read_table

log = logging.getLogger(__name__)

STAGES = ("ingest", "train", "evaluate", "trends")


@dataclass(frozen=True)
class StageTime:
    """Row count and elapsed time for one pipeline stage."""

    stage: str
    rows: int
    seconds: float

    @property
    def rows_per_second(self) -> float:
        return self.rows / self.seconds


class Workflow:
    """A four-stage pipeline that reads exports from ``source`` and writes all results under ``output``."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        settings: TrainingSettings = TrainingSettings(),
    ):
        self.spark = spark
        self.source = source
        self.settings = settings
        self.clean_tweets = f"{output}/processed/clean_tweets"
        self.model = f"{output}/models/sentiment"
        self.predictions = f"{output}/results/sentiment_predictions"
        self.evaluation = f"{output}/results/evaluation"
        self.trends = f"{output}/results/trends"

    def run(self, first_stage: str = STAGES[0]) -> list[StageTime]:
        """Run ``first_stage`` and all later stages, overwriting their previous output."""
        if first_stage not in STAGES:
            raise InputError(
                f"There is no stage {first_stage!r}; the stages are {', '.join(STAGES)}."
            )
        jobs = {
            "ingest": lambda: ingest_exports(
                self.spark, self.source, self.clean_tweets
            ),
            "train": lambda: train_and_test(
                self._examples(), self.model, self.predictions, self.settings
            ),
            "evaluate": lambda: evaluate_predictions(
                self.spark, self.predictions, self.evaluation
            ),
            "trends": lambda: report_trends(
                self.spark, self.predictions, self.clean_tweets, self.trends
            ),
        }
        timings = []
        for stage in STAGES[STAGES.index(first_stage) :]:
            start_time = time.perf_counter()
            row_count = jobs[stage]().rows
            timing = StageTime(stage, row_count, time.perf_counter() - start_time)
            log.info(
                "Stage %s: %d rows in %.1f s, %.0f rows/s",
                stage,
                row_count,
                timing.seconds,
                timing.rows_per_second,
            )
            timings.append(timing)
        return timings

    def row_counts(self) -> DataFrame:
        """Return the row counts of the stage outputs by keyword sentiment, for reconciliation across stages."""
        one = F.lit(1)
        is_correct = F.col("prediction") == F.col("label")
        stage_dfs = [
            self._examples().select("sentiment", one.alias("clean_rows")),
            read_table(self.spark, self.predictions).select(
                "sentiment",
                one.alias("test_rows"),
                is_correct.cast("int").alias("correct_rows"),
            ),
            read_table(self.spark, f"{self.trends}/daily").select(
                "sentiment", F.col("pairs").alias("trend_rows")
            ),
        ]
        combined_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            stage_dfs,
        )
        return combined_df.groupBy("sentiment").agg(
            *[sum_or_zero(name).alias(name) for name in combined_df.columns[1:]]
        )

    def _examples(self) -> DataFrame:
        return keyword_examples(
            read_table(
                self.spark,
                self.clean_tweets,
                required=["tweet_id", "lang", "text_clean"],
            )
        )
