"""Data quality checks on the inputs and the static keyword lists, to run before relying on a report."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.functions.columns import with_column_no_pushdown
from moodtide.functions.labels import KeywordLists, country
from moodtide.functions.lexicon import (
    OTHER_COUNTRY,
    SENTIMENT_KEYWORDS,
    TARGET_LANGUAGES,
)
from moodtide.operators.cleaning import clean_tweets, is_clean_tweet
from moodtide.operators.ranking import top_n
from moodtide.workspace import materialize


def languages(tweets: DataFrame) -> DataFrame:
    """Count rows, distinct tweets and rows that pass cleaning for each raw language code."""
    counts = tweets.groupBy("lang").agg(
        F.count("*").alias("raw_rows"),
        F.count_distinct("tweet_id").alias("distinct_tweets"),
        F.count_if(is_clean_tweet()).alias("clean_rows"),
    )
    # A corrupt export can make the language column high-cardinality, so avoid a single-partition window.
    counts = materialize(counts, "languages")
    total_clean_rows = counts.agg(F.sum("clean_rows")).scalar()
    return counts.withColumn(
        "clean_share", F.try_divide("clean_rows", total_clean_rows)
    )


def coverage(predictions: DataFrame, tweets: DataFrame) -> DataFrame:
    """Count matched, unscored and orphan ids, and measure the join fan-out caused by duplicate ids."""
    all_ids = predictions.select(
        "tweet_id", F.lit(True).alias("is_prediction")
    ).unionByName(tweets.select("tweet_id", F.lit(False).alias("is_prediction")))
    id_counts = all_ids.groupBy("tweet_id").agg(
        F.count_if("is_prediction").alias("scored"),
        F.count_if(~F.col("is_prediction")).alias("fetched"),
    )
    scored = F.col("scored")
    fetched = F.col("fetched")
    status = (
        F.when(scored == 0, "unscored")
        .when(fetched == 0, "orphan")
        .otherwise("matched")
    )
    return id_counts.groupBy(
        status.alias("status"), (F.greatest(scored, fetched) > 1).alias("repeated")
    ).agg(
        F.count("*").alias("ids"),
        F.sum(scored).alias("prediction_rows"),
        F.sum(fetched).alias("tweet_rows"),
        F.sum(scored * fetched).alias("paired_rows"),
    )


def sentiment_keyword_hits(
    tweets: DataFrame, keywords: KeywordLists = SENTIMENT_KEYWORDS
) -> DataFrame:
    """Count clean tweets with substring and whole-word matches per keyword and language, including zero counts."""
    lexicon = [
        (word, polarity) for polarity, words in keywords.items() for word in words
    ]
    text = F.col("text_clean")
    matched_keywords = F.array(
        *[F.when(text.contains(word), word) for word in dict(lexicon)]
    )
    hits = (
        clean_tweets(tweets)
        .select("lang", "text_clean", F.explode(matched_keywords).alias("keyword"))
        .filter(F.col("keyword").isNotNull())
        .groupBy("keyword", "lang")
        .agg(
            F.count("*").alias("hit_rows"),
            F.count_if(
                _pad_with_spaces(text).contains(_pad_with_spaces(F.col("keyword")))
            ).alias("whole_word_rows"),
        )
    )
    grid = [
        {"keyword": word, "lang": lang, "polarity": label}
        for word, label in lexicon
        for lang in TARGET_LANGUAGES
    ]
    all_combinations = tweets.sparkSession.createDataFrame(pa.Table.from_pylist(grid))
    return all_combinations.join(hits, ["keyword", "lang"], "left").fillna(0)


def top_unmatched_locations(tweets: DataFrame, count: int = 100) -> DataFrame:
    """Return the top ``count`` locations that match no country keyword, ranked by distinct ``users``."""
    unmatched = (
        with_column_no_pushdown(
            tweets.filter(F.trim("location") != ""), "country", country()
        )
        .filter(F.col("country") == OTHER_COUNTRY)
        .groupBy(F.lower(F.trim("location")).alias("place"))
        .agg(
            F.count_distinct("user_id").alias("users"), F.count("*").alias("tweet_rows")
        )
    )
    return top_n(unmatched, count, F.desc("users"), "place").select(
        "place", "position", "users", "tweet_rows"
    )


def _pad_with_spaces(text: Column) -> Column:
    return F.concat(F.lit(" "), text, F.lit(" "))
