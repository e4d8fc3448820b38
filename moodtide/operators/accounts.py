"""Per-account behaviour metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions.text import is_repost
from moodtide.functions.times import parse_local_date
from moodtide.operators.latest import latest_rows


def account_behaviour(tweets: DataFrame) -> DataFrame:
    """Compute tweet volume, daily activity, repost and reply shares, mean engagement and audience per ``user_id``.

    Tweets are pre-aggregated by account and day, which reduces even the most active account to one row per day.
    """
    latest_tweets = latest_rows(
        tweets,
        "user_id",
        parse_local_date("created_at").alias("date"),
        is_repost("text").alias("repost"),
        F.col("reply_to_id").isNotNull().alias("reply"),
        "retweet_count",
        "like_count",
        "user_followers",
        "user_verified",
    )
    daily_stats = (
        latest_tweets.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "date")
        .agg(
            F.count("*").alias("posts"),
            F.count_if("repost").alias("reposts"),
            F.count_if("reply").alias("replies"),
            F.sum(F.col("retweet_count").cast("double")).alias("retweets"),
            F.count("retweet_count").alias("posts_with_retweets"),
            F.sum(F.col("like_count").cast("double")).alias("likes"),
            F.count("like_count").alias("posts_with_likes"),
            F.max("user_followers").alias("followers"),
            F.bool_or("user_verified").alias("verified"),
        )
    )
    return daily_stats.groupBy("user_id").agg(
        F.sum("posts").alias("tweets"),
        F.count("date").alias("active_days"),
        F.max(F.when(F.col("date").isNotNull(), F.col("posts")).otherwise(0)).alias(
            "busiest_day_tweets"
        ),
        (F.sum("reposts") / F.sum("posts")).alias("repost_share"),
        (F.sum("replies") / F.sum("posts")).alias("reply_share"),
        F.try_divide(F.sum("retweets"), F.sum("posts_with_retweets")).alias(
            "mean_retweets"
        ),
        F.try_divide(F.sum("likes"), F.sum("posts_with_likes")).alias("mean_likes"),
        F.max("followers").alias("max_followers"),
        F.coalesce(F.bool_or("verified"), F.lit(False)).alias("verified"),
    )
