"""Public opinion by day, country and hashtag, based on stored predictions or keyword labels for the full corpus."""

from pyspark.sql import DataFrame, SparkSession

from moodtide.jobs.reports import report_trends
from moodtide.operators import opinion, trends
from moodtide.sources.tables import load_table, table_path
from moodtide.workspace import new_scratch_path


def trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four opinion reports (daily, country, top hashtags, retweet peaks) and return their union."""
    predictions_path = table_path(data_dir, "predictions")
    tweets_path = table_path(data_dir, "tweets")
    return report_trends(
        spark, predictions_path, tweets_path, new_scratch_path(spark, "trends")
    ).reports.stacked()


def publish_chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pivoted, sorted and labelled tables for the four charts and return their union."""
    predictions_path = table_path(data_dir, "predictions")
    tweets_path = table_path(data_dir, "tweets")
    return report_trends(
        spark, predictions_path, tweets_path, new_scratch_path(spark, "trends")
    ).charts.stacked()


def trend_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored prediction with its tweet's creation time, location, hashtags and retweet count."""
    return trends.attach_tweet_details(*_load_predictions_and_tweets(spark, data_dir))


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count classified tweets per day, pivoted by sentiment."""
    return trends.sentiment_by_day(*_load_predictions_and_tweets(spark, data_dir))


def country_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count classified tweets per target country, pivoted by sentiment and ranked by descending total."""
    return trends.sentiment_by_country(*_load_predictions_and_tweets(spark, data_dir))


def top_hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment counts for the ten most frequent hashtags in the classified tweets."""
    return trends.sentiment_by_top_hashtag(
        *_load_predictions_and_tweets(spark, data_dir)
    )


def hashtag_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sentiment counts for each hashtag in the classified tweets."""
    return trends.sentiment_by_hashtag_and_day(
        *_load_predictions_and_tweets(spark, data_dir)
    )


def daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum retweets of classified tweets per day, add the peak threshold and flag the days that exceed it."""
    return trends.engagement_by_day(
        *_load_predictions_and_tweets(spark, data_dir)
    ).orderBy("date")


def engagement_top_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest daily retweet peaks for the classified tweets."""
    return trends.strongest_peaks(
        trends.engagement_by_day(*_load_predictions_and_tweets(spark, data_dir))
    )


def corpus_sentiment_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the keyword sentiment of all cleaned tweets by month and language."""
    return opinion.monthly_sentiment_by_language(load_table(spark, data_dir, "tweets"))


def country_sentiment_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net keyword sentiment per target country and month, along with the previous month's value."""
    return opinion.monthly_sentiment_by_country(load_table(spark, data_dir, "tweets"))


def sentiment_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day shares of positive and negative tweets, filling in missing dates."""
    return opinion.rolling_sentiment(load_table(spark, data_dir, "tweets"))


def _load_predictions_and_tweets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "predictions"), load_table(
        spark, data_dir, "tweets"
    )
