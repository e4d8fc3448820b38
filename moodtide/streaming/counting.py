"""Incremental counts. Each micro-batch is aggregated first, and only its counts are added to the stored totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.columns import (
    sentiment_counts,
    sum_columns,
    with_column_no_pushdown,
)
from moodtide.functions.labels import country
from moodtide.functions.lexicon import SENTIMENTS
from moodtide.functions.times import (
    more_than_hours_after,
    truncate_to_utc_hour,
    parse_utc_timestamp,
    parse_local_date,
)
from moodtide.operators.cleaning import labelled_tweets
from moodtide.operators.hashtags import tag_occurrences
from moodtide.operators.latest import latest_rows
from moodtide.sources.layered import LayeredTable
from moodtide.sources.schemas import PREDICTION_FIELDS
from moodtide.sources.tables import read_with_schema, replace_table, filter_by_keys
from moodtide.streaming.base import MergingJob

LATE_AFTER_HOURS = 48

_FETCH_KEY = ["fetched_micros", "tweet_id"]


class DailySentiment(MergingJob):
    """Count cleaned tweets by date and keyword sentiment. Duplicate fetches are counted once.

    A duplicate can arrive at any time, so a second table tracks every fetch already counted. Spark's built-in
    ``dropDuplicates`` would keep them all in the state store and shuffle all duplicates of a fetch to one task.
    """

    reads = ("tweet_id", "collected_at", "lang", "text", "created_at")
    schema = "date date, positive bigint, negative bigint, neutral bigint"
    key = ("date",)
    small = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "fetched_micros bigint, tweet_id bigint"
        self.counted = LayeredTable(
            spark, f"{folder}/counted", schema, _FETCH_KEY, _deduplicate_fetches
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(*sum_columns(*SENTIMENTS))

    def merge_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        time_columns = {
            "fetched_micros": F.unix_micros("collected_at"),
            "date": parse_local_date("created_at"),
        }
        fetches = (
            labelled_tweets(batch_df)
            .withColumns(time_columns)
            .select(*_FETCH_KEY, "date", "sentiment")
        )
        incoming_df = self.hold(fetches.distinct())
        new_df = incoming_df.join(
            self.counted.look_up(incoming_df), _FETCH_KEY, "left_anti"
        )
        # Commit the counts first: if the job fails between the two writes, they are final and are not recomputed.
        self.table.add(new_df.groupBy("date").agg(*sentiment_counts()), batch_id)
        self.counted.add(incoming_df.select(*_FETCH_KEY), batch_id)


class HourlyHashtags(MergingJob):
    """Count hashtags by UTC hour of tweet creation; ``late`` counts those fetched over 48 hours after creation."""

    reads = ("created_at", "collected_at", "hashtags")
    schema = "hour_start timestamp_ltz, tag string, on_time bigint, late bigint"
    key = ("hour_start", "tag")

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(*sum_columns("on_time", "late"))

    def merge_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = with_column_no_pushdown(
            batch_df, "created_utc", parse_utc_timestamp("created_at")
        )
        is_late = more_than_hours_after("collected_at", "created_utc", LATE_AFTER_HOURS)
        counts_df = (
            tag_occurrences(parsed_df.filter(F.col("created_utc").isNotNull()))
            .groupBy(truncate_to_utc_hour("created_utc").alias("hour_start"), "tag")
            .agg(
                F.count_if(~is_late).alias("on_time"), F.count_if(is_late).alias("late")
            )
        )
        self.table.add(counts_df, batch_id)


class CountrySentiment(MergingJob):
    """Count total and ``correct`` incoming predictions by country and stored sentiment.

    The country comes from each tweet's latest fetch in the static ``tweets`` table. The job persists this lookup, so
    a restart needs ``tweets`` only to refresh it. Predictions with no matching tweet are counted under a null country.
    """

    reads = PREDICTION_FIELDS
    schema = "user_location string, sentiment string, scored bigint, correct bigint"
    key = ("user_location", "sentiment")
    small = True

    def __init__(
        self, spark: SparkSession, folder: str, tweets: DataFrame | None = None
    ):
        super().__init__(spark, folder)
        if tweets is not None:
            countries_df = latest_rows(tweets, country().alias("user_location"))
            replace_table(
                countries_df.sortWithinPartitions("tweet_id"), f"{folder}/countries"
            )
        self.countries = read_with_schema(
            spark, f"{folder}/countries", "tweet_id bigint, user_location string"
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(*sum_columns("scored", "correct"))

    def merge_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        per_tweet_df = batch_df.groupBy("tweet_id", "sentiment").agg(
            F.count("*").alias("scored"),
            F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
        )
        incoming_df = self.hold(per_tweet_df)
        enriched_df = incoming_df.join(
            filter_by_keys(self.countries, incoming_df, ["tweet_id"]),
            "tweet_id",
            "left",
        )
        self.table.add(self.combine(enriched_df), batch_id)


def _deduplicate_fetches(fetches: DataFrame) -> DataFrame:
    """Deduplicate fetches and sort each partition by fetch time so lookups can skip most of a large layer."""
    return fetches.distinct().sortWithinPartitions(*_FETCH_KEY)
