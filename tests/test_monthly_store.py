"""Tests for compacting upserted tweets into monthly files."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from moodtide.jobs import monthly_store
from moodtide.jobs.monthly_store import MonthlyStore
from moodtide.plans.storage import compact_tweet_store
from moodtide.sources.tables import overwrite_table
from tests.builders import START, build_dataframe, tweet, write_tables
from tests.compare import assert_same_rows


def test_compaction_limits_file_count_and_size_per_month(spark, tmp_path, empty_dir):
    tweets = [tweet(i, retweet_count=2) for i in range(100)] * 2
    tweets += [
        tweet(0, hour=1, created_at="2022-04-30", retweet_count=-1),
        tweet(1, hour=2, created_at=None),
    ]
    monthly_df = compact_tweet_store(
        spark, write_tables(tmp_path, {"tweets": tweets}), rows_per_file=20
    )
    expected = [
        (date(2022, 3, 1), 98, 196, 0),
        (date(2022, 4, 1), 1, -1, 1),
        (None, 1, 0, 2),
    ]
    assert_same_rows(
        monthly_df.select(monthly_df.columns[:4]),
        [(*row, START.replace(hour=hour)) for *row, hour in expected],
    )
    assert monthly_df.filter(
        "largest_file_rows > 20 OR files > 2 * ceil(tweets / 20)"
    ).isEmpty()
    assert compact_tweet_store(spark, empty_dir).isEmpty()


def test_interrupted_compaction_does_not_lose_data(spark, tmp_path, monkeypatch):
    store = MonthlyStore(spark, str(tmp_path))
    store.upsert(build_dataframe(spark, "tweets", [tweet(1, "old"), tweet(2, "kept")]))
    store.compact()
    assert [path.name for path in tmp_path.iterdir()] == ["current"]
    store.upsert(
        build_dataframe(
            spark, "tweets", [tweet(1, None, hour=1), tweet(2, "stale", hour=-1)]
        )
    )

    def failing_overwrite(df, *args):
        overwrite_table(
            df.withColumn("text", F.raise_error("power cut").cast("string")), *args
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(monthly_store, "overwrite_table", failing_overwrite)
        store.compact()
    reopened_store = MonthlyStore(spark, str(tmp_path))
    expected = [(1, None), (2, "kept")]
    assert_same_rows(reopened_store.read().select("tweet_id", "text"), expected)
    reopened_store.compact()
    assert_same_rows(
        spark.read.parquet(reopened_store.current).select("tweet_id", "text"), expected
    )
