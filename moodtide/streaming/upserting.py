"""Streaming upserts in which a newer fetch of a tweet replaces an older one, regardless of arrival order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.columns import sum_columns
from moodtide.functions.times import parse_local_date
from moodtide.operators.latest import latest_rows
from moodtide.operators.peaks import flag_peaks
from moodtide.sources.layered import LayeredTable
from moodtide.streaming.base import MergingJob

_COUNTED_FETCH_SCHEMA = (
    "tweet_id bigint, collected_at timestamp_ltz, date date, retweets bigint"
)


class LatestTweets(MergingJob):
    """Maintain the latest text and counts for each tweet."""

    reads = (
        "tweet_id",
        "collected_at",
        "text",
        "retweet_count",
        "like_count",
        "reply_count",
        "user_followers",
    )
    schema = (
        "tweet_id bigint, collected_at timestamp_ltz, text string, retweet_count bigint, like_count bigint, "
        "reply_count bigint, user_followers bigint"
    )
    key = ("tweet_id",)

    def combine(self, df: DataFrame) -> DataFrame:
        return _get_latest_fetches(df)

    def merge_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add(self.combine(batch_df), batch_id)


class EngagementPeaks(MergingJob):
    """Maintain daily retweet totals, the peak threshold and peak flags as refetches update the counts.

    A second table stores each tweet's contribution. Each batch looks up only its own tweets there and applies the
    deltas to the daily totals.
    """

    reads = ("tweet_id", "collected_at", "created_at", "retweet_count")
    schema = "date date, tweets bigint, interactions bigint, threshold double, is_peak boolean"
    key = ("date",)
    small = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counted = LayeredTable(
            spark,
            f"{folder}/counted",
            _COUNTED_FETCH_SCHEMA,
            ["tweet_id"],
            _get_sorted_latest_fetches,
        )

    def combine(self, df: DataFrame) -> DataFrame:
        # A refetch may move a tweet to another date, and leave its old date without tweets.
        daily_df = (
            df.groupBy("date")
            .agg(*sum_columns("tweets", "interactions"))
            .filter(F.col("tweets") > 0)
        )
        return flag_peaks(daily_df, "interactions")

    def merge_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        date = parse_local_date("created_at").alias("date")
        retweets = F.col("retweet_count").alias("retweets")
        incoming_df = self.hold(latest_rows(batch_df, "collected_at", date, retweets))
        # Commit the totals first: if the job fails between the two writes, they are final and are not recomputed.
        self.table.add(
            _compute_deltas(self.counted.look_up(incoming_df), incoming_df), batch_id
        )
        self.counted.add(incoming_df, batch_id)

    def result(self) -> DataFrame:
        return super().result().drop("tweets")


def _get_latest_fetches(fetches: DataFrame) -> DataFrame:
    return latest_rows(
        fetches, *[name for name in fetches.columns if name != "tweet_id"]
    )


def _get_sorted_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Keep the latest fetch per tweet and sort each partition by ID so lookups can skip most of a large layer."""
    return _get_latest_fetches(fetches).sortWithinPartitions("tweet_id")


def _compute_deltas(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Compute daily deltas by adding each new or more recent fetch and retracting the one it replaces, if any."""

    def build_delta(date_col: str, retweets_col: str, sign: Column) -> Column:
        interactions = sign * F.coalesce(retweets_col, F.lit(0))
        return F.struct(
            F.col(date_col).alias("date"),
            sign.alias("tweets"),
            interactions.alias("interactions"),
        )

    previous_df = existing_df.toDF(
        "tweet_id", "old_collected_at", "old_date", "old_retweets"
    )
    joined_df = incoming_df.join(previous_df, "tweet_id", "left")
    was_counted = F.col("old_collected_at").isNotNull()
    updates_df = joined_df.filter(
        ~was_counted | (F.col("collected_at") > F.col("old_collected_at"))
    )
    deltas = F.array(
        build_delta("date", "retweets", F.lit(1)),
        build_delta("old_date", "old_retweets", -was_counted.cast("int")),
    )
    return (
        updates_df.select(F.inline(deltas))
        .groupBy("date")
        .agg(*sum_columns("tweets", "interactions"))
    )
