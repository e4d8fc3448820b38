"""Tests that approximate queries stay within their documented error bounds of the exact results."""

import bisect
import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from moodtide.operators.estimates import (
    estimate_active_accounts,
    estimate_frequent_tags,
)
from moodtide.plans import estimates, features
from moodtide.plans.common_sql import CLEAN, DERIVED
from moodtide.plans.hashtags_sql import TAG_OCCURRENCES_SQL
from moodtide.plans.tweets_sql import CLEAN_TEXTS_SQL
from tests.compare import assert_same_rows, to_tuples, run_sql


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_daily_users_is_exact_at_low_cardinality(spark, folder):
    exact_sql = f"""WITH posts AS (SELECT date, user_id FROM {DERIVED} WHERE date IS NOT NULL)
        SELECT date, count(*), count(DISTINCT user_id),
            (SELECT count(DISTINCT user_id) FROM posts WHERE date BETWEEN own.date - 6 AND own.date)
        FROM posts AS own GROUP BY date"""
    assert_same_rows(
        estimates.approx_daily_users(spark, folder),
        to_tuples(run_sql(exact_sql, folder)),
    )


def test_approx_daily_users_is_within_tolerance_at_high_cardinality(
    spark, separate_partitions
):
    day = F.floor(F.col("id") / 100_000)
    tweets_df = spark.range(300_000).select(
        F.concat(F.lit("2022-03-"), day + 1).alias("created_at"),
        (F.col("id") - day * 50_000).alias("user_id"),
    )
    last_day = (
        estimate_active_accounts(tweets_df)
        .filter(F.col("date") == date(2022, 3, 3))
        .first()
    )
    assert (last_day.users, last_day.users_7d) == pytest.approx(
        (100_000, 200_000), rel=0.03
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    exact_sql = f"""SELECT lang, sentiment, list(retweet_count ORDER BY retweet_count)
        FROM {CLEAN} WHERE retweet_count IS NOT NULL GROUP BY ALL"""
    groups = {
        (lang, sentiment): values
        for lang, sentiment, values in to_tuples(run_sql(exact_sql, folder))
    }
    for row in estimates.approx_retweet_quantiles(spark, folder).collect():
        values = groups.pop((row.lang, row.sentiment))
        assert row.tweets == len(values)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            tolerance = 1 + 0.002 * len(values)
            assert (
                values.index(estimate) + 1 - tolerance
                <= quantile * len(values)
                <= bisect.bisect(values, estimate) + tolerance
            )
    assert not groups


def test_frequent_hashtags(spark, folder, separate_partitions):
    exact_counts = dict(
        to_tuples(
            run_sql(
                f"SELECT tag, count(*) FROM ({TAG_OCCURRENCES_SQL}) GROUP BY tag",
                folder,
            )
        )
    )
    total = sum(exact_counts.values())
    reported = estimates.approx_frequent_hashtags(spark, folder).collect()
    assert {row.tag for row in reported} >= {
        tag for tag, count in exact_counts.items() if count >= 0.005 * total
    }
    for row in reported:
        assert row.total == total
        assert exact_counts[row.tag] >= 0.004 * total
        assert abs(row.estimate - exact_counts[row.tag]) <= 0.001 * total


def test_frequent_hashtags_when_cardinality_exceeds_sketch_capacity(
    spark, separate_partitions
):
    rare_tag = F.translate(
        (F.col("id") + 1000).cast("string"), "0123456789", "abcdefghij"
    )
    tag = (
        F.when(F.col("id") % 200 == 0, "often")
        .when(F.col("id") % 300 == 1, "seldom")
        .otherwise(rare_tag)
    )
    (result,) = estimate_frequent_tags(
        spark.range(300_000).select(tag.alias("hashtags"))
    ).collect()
    assert (result.tag, result.total) == ("often", 300_000)
    assert abs(result.estimate - 1500) <= 300


def test_sampled_shares(spark, folder):
    exact_sql = f"""SELECT lang, sentiment, count(*) / sum(count(*)) OVER (PARTITION BY lang)
        FROM {CLEAN} GROUP BY lang, sentiment"""
    shares = {
        (lang, sentiment): share
        for lang, sentiment, share in to_tuples(run_sql(exact_sql, folder))
    }
    sampled = estimates.sampled_sentiment_shares(spark, folder).collect()
    assert len(sampled) == 3 * len({lang for lang, _ in shares})
    for row in sampled:
        if row.sampled_rows == 0:
            assert row.share is row.margin is None
        else:
            assert abs(
                row.share - shares.get((row.lang, row.sentiment), 0)
            ) <= 3 / math.sqrt(row.sampled_rows)
            assert row.margin == pytest.approx(
                1.96 * math.sqrt(row.share * (1 - row.share) / row.sampled_rows)
            )


def test_sample_and_split_are_consistent_per_tweet_id(spark, folder):
    clean_rows = to_tuples(run_sql(CLEAN_TEXTS_SQL, folder))
    sample_df = features.sample_tweets(spark, folder)
    sampled_ids = {row.tweet_id for row in sample_df.collect()}
    assert_same_rows(sample_df, [row for row in clean_rows if row[0] in sampled_ids])
    split_df = features.split_train_test(spark, folder)
    assert_same_rows(split_df.drop("split"), [row[:2] for row in clean_rows])
    assert split_df.select("tweet_id", "split").distinct().count() == len(
        {row[0] for row in clean_rows}
    )
