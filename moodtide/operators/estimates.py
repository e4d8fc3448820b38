"""Single-scan approximate aggregations. Only fixed-size sketches or partial counts are shuffled, never input rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.errors import InputError
from moodtide.functions.columns import sentiment_counts
from moodtide.functions.labels import keyword_sentiment
from moodtide.functions.lexicon import SENTIMENTS
from moodtide.functions.sampling import SEED, in_sample
from moodtide.operators.cleaning import (
    clean_tweets,
    filter_valid_dates,
    labelled_tweets,
)
from moodtide.operators.hashtags import tag_occurrences

# A theta sketch with 2**14 entries is exact up to that many accounts, and has a standard error of 0.8% beyond.
_THETA_LOG_ENTRIES = 14

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A frequent-items sketch with m counters has a count error of at most this factor * total / m.
_FREQUENT_ITEMS_ERROR = 3.5

_Z_95_PERCENT = 1.96

# Per-task sketches are first merged into this many buckets, so that no single task has to merge them all.
_SKETCH_BUCKETS = 64


def estimate_active_accounts(tweets: DataFrame, days: int = 7) -> DataFrame:
    """Return exact ``tweet_rows`` and approximate distinct ``users`` per date, plus users over the last ``days``.

    Each day is sketched once; the rolling count comes from the union of the daily sketches.
    """
    daily_sketches = (
        filter_valid_dates(tweets)
        .withColumn("lot", _sketch_bucket())
        .groupBy("date", "lot")
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg("user_id", _THETA_LOG_ENTRIES).alias("sketch"),
        )
        .groupBy("date")
        .agg(
            F.sum("rows").alias("rows"),
            F.theta_union_agg("sketch", _THETA_LOG_ENTRIES).alias("sketch"),
        )
        .withColumn("users", F.theta_sketch_estimate("sketch"))
    )
    is_current_day = F.col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy(F.date_add("date", "age").alias("date"))
        .agg(
            F.max(F.when(is_current_day, F.col("rows"))).alias("tweet_rows"),
            F.max(F.when(is_current_day, F.col("users"))).alias("users"),
            F.theta_sketch_estimate(
                F.theta_union_agg("sketch", _THETA_LOG_ENTRIES)
            ).alias(f"users_{days}d"),
        )
        .filter(F.col("tweet_rows").isNotNull())
    )


def estimate_retweet_quantiles(tweets: DataFrame) -> DataFrame:
    """Return exact ``tweets`` and approximate p50, p90 and p99 retweet counts per language and keyword sentiment."""
    quantiles = F.percentile_approx(
        "retweet_count", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        labelled_tweets(tweets.filter(F.col("retweet_count").isNotNull()))
        .groupBy("lang", "sentiment")
        .agg(
            F.count("*").alias("tweets"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def estimate_frequent_tags(
    tweets: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return every tag with at least ``min_share`` of all occurrences, and none below ``min_share - tolerance``.

    The sketch is sized for an error of at most half the tolerance, and the cutoff is midway between the two bounds.
    """
    if not 0 < tolerance < min_share:
        raise InputError(
            f"The tolerance must lie between 0 and the minimum share, not {tolerance}."
        )
    max_candidates = math.ceil(1 / (min_share - tolerance))
    num_counters = max(math.ceil(2 * _FREQUENT_ITEMS_ERROR / tolerance), max_candidates)
    candidates = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {max_candidates})"
    )
    return (
        tag_occurrences(tweets)
        .withColumn("lot", _sketch_bucket())
        .groupBy("lot")
        .agg(
            F.expr(f"approx_top_k_accumulate(tag, {num_counters})").alias("sketch"),
            F.count("*").alias("uses"),
        )
        .groupBy(
            F.lit("all")
        )  # Without a grouping key, Spark fails to combine the sketches of an empty partition.
        .agg(candidates.alias("candidates"), F.sum("uses").alias("total"))
        .select(F.inline("candidates").alias("tag", "estimate"), "total")
        .filter(F.col("estimate") >= (min_share - tolerance / 2) * F.col("total"))
    )


def estimate_sentiment_shares(
    tweets: DataFrame, fraction: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Estimate sentiment shares per language from a sample, with a 95% ``margin`` of error.

    Only sampled rows are cleaned and labelled. A language with no sampled rows still appears, with null estimates.
    """
    sampled_text = F.when(in_sample("tweet_id", fraction, seed), F.col("text_clean"))
    counts = (
        clean_tweets(tweets)
        .select("lang", sampled_text.alias("text_clean"))
        .withColumn(
            "sentiment", F.when(F.col("text_clean").isNotNull(), keyword_sentiment())
        )
        .groupBy("lang")
        .agg(F.count("sentiment").alias("sampled_rows"), *sentiment_counts())
        .unpivot(["lang", "sampled_rows"], list(SENTIMENTS), "sentiment", "rows")
    )
    share = F.try_divide("rows", "sampled_rows")
    margin = _Z_95_PERCENT * F.sqrt(F.try_divide(share * (1 - share), "sampled_rows"))
    return counts.select(
        "lang",
        "sentiment",
        "sampled_rows",
        share.alias("share"),
        margin.alias("margin"),
    )


def _sketch_bucket() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(_SKETCH_BUCKETS))
