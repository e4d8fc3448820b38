"""Opinion reports built from stored predictions joined to their tweets.

An id with k predictions and m tweet rows is counted k * m times. To avoid this join fan-out, the reports pre-aggregate
predictions per id and attach the count to each tweet as the weight column ``pairs``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.functions.columns import sum_or_zero, sum_columns
from moodtide.functions.hashtags import extract_tags
from moodtide.functions.lexicon import COUNTRY_KEYWORDS, OTHER_COUNTRY, SENTIMENTS
from moodtide.functions.times import parse_local_date
from moodtide.operators.cleaning import filter_key_countries, with_country_and_date
from moodtide.operators.hashtags import tag_occurrences
from moodtide.operators.peaks import flag_peaks
from moodtide.operators.ranking import top_n
from moodtide.workspace import materialize

TWEET_DETAILS = ("created_at", "location", "hashtags", "retweet_count", "lang")
TOP_TAGS = 10
TOP_PEAKS = 3


@dataclass(frozen=True)
class OpinionReports:
    """The source data for the four standard charts."""

    daily: DataFrame
    country: DataFrame
    hashtag: DataFrame
    engagement: DataFrame

    def stacked(self) -> DataFrame:
        """Union the four reports in long format: ``section``, ``item``, ``sentiment``, ``value`` and ``is_peak``."""

        def build_section(
            name: str, item_col: str, value_col: str, sentiment: Column, is_peak: Column
        ) -> DataFrame:
            return getattr(self, name).select(
                F.lit(name).alias("section"),
                F.col(item_col).cast("string").alias("item"),
                sentiment.alias("sentiment"),
                F.col(value_col).alias("value"),
                is_peak.alias("is_peak"),
            )

        sentiment = F.col("sentiment")
        not_peak = F.lit(False)
        return (
            build_section("daily", "date", "pairs", sentiment, not_peak)
            .unionByName(
                build_section("country", "user_location", "pairs", sentiment, not_peak)
            )
            .unionByName(
                build_section("hashtag", "tag", "occurrences", sentiment, not_peak)
            )
            .unionByName(
                build_section(
                    "engagement", "date", "interactions", F.lit(None), F.col("is_peak")
                )
            )
        )


def attach_tweet_details(predictions: DataFrame, tweets: DataFrame) -> DataFrame:
    """Join predictions to tweets on ``tweet_id``, one row per matching pair, and add country and date."""
    labels = predictions.select("tweet_id", "sentiment", "prediction", "label")
    return with_country_and_date(
        labels.join(tweets.select("tweet_id", *TWEET_DETAILS), "tweet_id")
    )


def weighted_pairs(
    predictions: DataFrame, tweets: DataFrame, *columns: str
) -> DataFrame:
    """Return the ``columns`` of each tweet row once per ``sentiment`` stored for its id, weighted by ``pairs``.

    The counts are grouped by more than the join key, which forces another shuffle before the join. Adaptive query
    execution needs that shuffle to split a skewed partition, which it does by bytes per task, regardless of the hot
    key's share of the table.
    """
    weights = predictions.groupBy("tweet_id", "sentiment").agg(
        F.count("*").alias("pairs")
    )
    return tweets.select("tweet_id", *columns).join(weights, "tweet_id")


def weighted_tweets(
    predictions: DataFrame, tweets: DataFrame, *columns: str
) -> DataFrame:
    """Return ``weighted_pairs`` with one column per sentiment, set to the weight if it matches and 0 otherwise."""
    weights = {
        name: F.when(F.col("sentiment") == name, F.col("pairs")).otherwise(0)
        for name in SENTIMENTS
    }
    return weighted_pairs(predictions, tweets, *columns).withColumns(weights)


def sentiment_by_day(predictions: DataFrame, tweets: DataFrame) -> DataFrame:
    """Return daily counts with one column per sentiment, ordered by date with nulls first."""
    weighted = weighted_tweets(predictions, tweets, "created_at")
    return (
        weighted.groupBy(parse_local_date("created_at").alias("date"))
        .agg(*sum_columns(*SENTIMENTS))
        .orderBy("date")
    )


def sentiment_by_country(predictions: DataFrame, tweets: DataFrame) -> DataFrame:
    """Return counts per key country with one column per sentiment, a ``total`` and a ``position`` ranked by total."""
    weighted = filter_key_countries(
        weighted_tweets(predictions, tweets.filter(F.col("location") != ""), "location")
    )
    totals = weighted.groupBy("user_location").agg(
        *sum_columns(*SENTIMENTS), F.sum("pairs").alias("total")
    )
    return top_n(totals, len(COUNTRY_KEYWORDS), F.desc("total"), "user_location")


def sentiment_by_top_hashtag(
    predictions: DataFrame, tweets: DataFrame, count: int = TOP_TAGS
) -> DataFrame:
    """Count occurrences of the top tags per sentiment, with each tag's ``position`` and display name ``hashtag``."""
    occurrences = tag_occurrences(weighted_pairs(predictions, tweets, "hashtags"))
    return _filter_top_tags(
        occurrences.groupBy("tag", "sentiment").agg(
            F.sum("pairs").alias("occurrences")
        ),
        count,
    )


def sentiment_by_hashtag_and_day(
    predictions: DataFrame, tweets: DataFrame
) -> DataFrame:
    """Return daily counts for every tag, with one column per sentiment."""
    weighted = weighted_tweets(predictions, tweets, "created_at", "hashtags")
    occurrences = tag_occurrences(
        weighted.withColumn("date", parse_local_date("created_at"))
    )
    return occurrences.groupBy("date", "tag").agg(*sum_columns(*SENTIMENTS))


def engagement_by_day(predictions: DataFrame, tweets: DataFrame) -> DataFrame:
    """Sum retweets per date as ``interactions``, and add the peak ``threshold`` and ``is_peak`` flag."""
    weighted = weighted_tweets(predictions, tweets, "created_at", "retweet_count")
    dated_retweets = weighted.withColumns(
        {"date": parse_local_date("created_at"), "retweets": _weighted_retweets()}
    )
    return _flag_engagement(dated_retweets)


def strongest_peaks(engagement: DataFrame, count: int = TOP_PEAKS) -> DataFrame:
    """Return the highest peaks from ``engagement_by_day``, each with a ``day_label`` for display."""
    return top_n(
        engagement.filter("is_peak"), count, F.desc("interactions"), "date"
    ).select(
        "date",
        "position",
        F.date_format("date", "dd-MM-yyyy").alias("day_label"),
        "interactions",
        "threshold",
    )


def opinion_reports(predictions: DataFrame, tweets: DataFrame) -> OpinionReports:
    """Build all four reports from a single join and one large aggregation.

    Each prediction-tweet pair is counted once under a null tag, by date and country, and once under each of its tags.
    """
    pairs = weighted_pairs(
        predictions, tweets, "created_at", "location", "hashtags", "retweet_count"
    )
    tags_with_null = F.array_prepend(
        extract_tags(F.coalesce("hashtags", F.lit(""))), F.lit(None).cast("string")
    )
    is_null_tag = F.col("tag").isNull()
    totals = materialize(
        with_country_and_date(pairs)
        .withColumn("tag", F.explode(tags_with_null))
        .groupBy(
            "sentiment",
            "tag",
            *[
                F.when(is_null_tag, F.col(name)).alias(name)
                for name in ("date", "user_location")
            ]
        )
        .agg(
            F.sum("pairs").alias("pairs"), F.sum(_weighted_retweets()).alias("retweets")
        ),
        "opinion-totals",
    )
    overall_totals = totals.filter(is_null_tag)
    key_country_totals = overall_totals.filter(F.col("user_location") != OTHER_COUNTRY)
    return OpinionReports(
        daily=overall_totals.groupBy("date", "sentiment").agg(*sum_columns("pairs")),
        country=key_country_totals.groupBy("user_location", "sentiment").agg(
            *sum_columns("pairs")
        ),
        hashtag=_filter_top_tags(
            totals.filter(~is_null_tag).withColumnRenamed("pairs", "occurrences"),
            TOP_TAGS,
        ),
        engagement=_flag_engagement(overall_totals),
    )


def _weighted_retweets() -> Column:
    return F.col("retweet_count") * F.col("pairs")


def _flag_engagement(dated_retweets: DataFrame) -> DataFrame:
    daily = dated_retweets.groupBy("date").agg(
        sum_or_zero("retweets").alias("interactions")
    )
    return flag_peaks(daily, "interactions").drop("z_score")


def _filter_top_tags(occurrences: DataFrame, count: int) -> DataFrame:
    """Keep the top ``count`` tags. Sentiment counts are nested per tag before ranking, so the input is scanned once."""
    by_tag = occurrences.groupBy("tag").agg(
        F.sum("occurrences").alias("total"),
        F.collect_list(F.struct("sentiment", "occurrences")).alias("breakdown"),
    )
    hashtag = F.when(F.col("tag").startswith("#"), F.col("tag")).otherwise(
        F.concat(F.lit("#"), "tag")
    )
    top_tags = top_n(by_tag, count, F.desc("total"), "tag").select(
        "tag", "position", F.inline("breakdown")
    )
    return top_tags.select(
        "tag", "sentiment", hashtag.alias("hashtag"), "position", "occurrences"
    )
