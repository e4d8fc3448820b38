"""Detect anomalous activity across the dataset. Tweets are deduplicated to their latest record."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.columns import sum_or_zero
from moodtide.functions.text import is_repost
from moodtide.operators.latest import latest_dated_rows
from moodtide.operators.peaks import PEAK_STDDEVS, flag_peaks

INTERACTION_KINDS = ("retweet", "like", "reply")

# A retweet count must exceed the daily threshold by this margin, so a count equal to the threshold is never flagged.
_VIRAL_MARGIN = 1e-6


def abnormal_interaction_days(tweets: DataFrame) -> DataFrame:
    """Return the days and kinds (retweet, like, reply) whose ``total`` is a peak, with ``threshold`` and ``z_score``."""
    daily_totals = (
        latest_dated_rows(tweets, *[f"{kind}_count" for kind in INTERACTION_KINDS])
        .groupBy("date")
        .agg(*[sum_or_zero(f"{kind}_count").alias(kind) for kind in INTERACTION_KINDS])
        .unpivot("date", list(INTERACTION_KINDS), "kind", "total")
    )
    return (
        flag_peaks(daily_totals, "total", series=["kind"])
        .filter("is_peak")
        .drop("is_peak")
    )


def bursts(tweets: DataFrame) -> DataFrame:
    """Return runs of consecutive days with peak tweet volume, each with its busiest day."""
    daily_volume = (
        latest_dated_rows(tweets).groupBy("date").agg(F.count("*").alias("volume"))
    )
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    run_id = F.unix_date("date") - F.row_number().over(Window.orderBy("date"))
    return (
        flag_peaks(daily_volume, "volume")
        .filter("is_peak")
        .withColumn("run", run_id)
        .groupBy("run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("days"),
            F.sum("volume").alias("tweets"),
            F.min_by("date", F.struct(-F.col("volume"), "date")).alias("peak_date"),
            F.max("volume").alias("peak_tweets"),
        )
        .drop("run")
    )


def viral_originals(tweets: DataFrame, deviations: float = PEAK_STDDEVS) -> DataFrame:
    """Return original tweets with retweets over ``deviations`` standard deviations above the originals' daily mean."""
    latest = latest_dated_rows(
        tweets,
        "user_id",
        "retweet_count",
        "user_followers",
        is_repost("text").alias("repost"),
    )
    originals = latest.filter(~F.col("repost") & F.col("retweet_count").isNotNull())
    threshold = F.avg("retweet_count") + deviations * F.stddev_samp("retweet_count")
    daily_thresholds = originals.groupBy("date").agg(threshold.alias("threshold"))
    retweets_per_follower = F.when(
        F.col("user_followers") > 0, F.col("retweet_count") / F.col("user_followers")
    )
    return (
        originals.join(
            F.broadcast(daily_thresholds), "date"
        )  # Safe to broadcast: at most one row per calendar day.
        .filter(F.col("retweet_count") - F.col("threshold") > _VIRAL_MARGIN)
        .withColumn("retweets_per_follower", retweets_per_follower)
        .select(
            "tweet_id",
            "date",
            "user_id",
            "retweet_count",
            "threshold",
            "retweets_per_follower",
        )
    )
