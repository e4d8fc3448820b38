"""Clean and label typed tweets, producing the input for most analyses. Supports batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.functions.columns import with_column_no_pushdown
from moodtide.functions.labels import KeywordLists, country, keyword_sentiment
from moodtide.functions.lexicon import (
    OTHER_COUNTRY,
    SENTIMENT_KEYWORDS,
    TARGET_LANGUAGES,
)
from moodtide.functions.text import (
    clean,
    is_plain_word,
    replace_non_alphanumeric,
    is_nonempty_after_cleaning,
    remove_links_and_mentions,
)
from moodtide.functions.times import parse_local_date


def is_clean_tweet(languages: Sequence[str] = TARGET_LANGUAGES) -> Column:
    """Return whether ``lang`` exactly matches one of ``languages`` and the text is non-empty after cleaning."""
    return F.col("lang").isin(*languages) & is_nonempty_after_cleaning("text")


def clean_tweets(
    tweets: DataFrame, languages: Sequence[str] = TARGET_LANGUAGES
) -> DataFrame:
    """Filter to clean tweets, keeping duplicates, and add ``text_clean``.

    Input that already has that column is the output of an ingest job, and its text is not cleaned again.
    """
    if "text_clean" in tweets.columns:
        return tweets.filter(
            F.col("lang").isin(*languages) & (F.col("text_clean") != "")
        )
    return tweets.filter(is_clean_tweet(languages)).withColumn(
        "text_clean", clean("text")
    )


def labelled_tweets(
    tweets: DataFrame, keywords: KeywordLists = SENTIMENT_KEYWORDS
) -> DataFrame:
    """Return the clean tweets with a keyword-based ``sentiment`` label.

    If all keywords are plain words, they are matched against partially cleaned text, so a query that selects only the
    label skips the remaining cleaning step.
    """
    sentiment = keyword_sentiment(keywords=keywords)
    if "text_clean" in tweets.columns or not all(
        is_plain_word(word) for words in keywords.values() for word in words
    ):
        return clean_tweets(tweets).withColumn("sentiment", sentiment)
    partially_cleaned = tweets.filter(is_clean_tweet()).withColumn(
        "text_clean", remove_links_and_mentions("text")
    )
    return partially_cleaned.withColumns(
        {"text_clean": replace_non_alphanumeric("text_clean"), "sentiment": sentiment}
    )


def with_country_and_date(tweets: DataFrame) -> DataFrame:
    """Add ``user_location`` (a key country or "Other") and ``date`` (null if ``created_at`` cannot be parsed)."""
    return tweets.withColumns(
        {"user_location": country(), "date": parse_local_date("created_at")}
    )


def filter_key_countries(tweets: DataFrame) -> DataFrame:
    """Keep rows located in a key country and add that country as ``user_location``."""
    return with_column_no_pushdown(tweets, "user_location", country()).filter(
        F.col("user_location") != OTHER_COUNTRY
    )


def filter_valid_dates(tweets: DataFrame) -> DataFrame:
    """Keep rows with a parseable ``created_at`` and add its local date as ``date``."""
    return with_column_no_pushdown(
        tweets, "date", parse_local_date("created_at")
    ).filter(F.col("date").isNotNull())
