"""Tests for streaming jobs across interruptions, restarts, late-arriving files and reprocessed batches."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from moodtide.plans import streams_sql
from moodtide.sources.layered import LAYERS_PER_COMPACTION
from moodtide.sources.tables import load_table
from moodtide.streaming.counting import CountrySentiment, DailySentiment, HourlyHashtags
from moodtide.streaming.replay import replay
from moodtide.streaming.upserting import EngagementPeaks, LatestTweets
from tests.builders import START, build_arrow_table, serialize_hashtags, tweet
from tests.compare import assert_matches_sql

FIRST_TWEET = tweet(
    1, "war", hour=48, retweet_count=5, hashtags=serialize_hashtags("Aid")
)
SECOND_TWEET = tweet(2, "hope", hour=9, retweet_count=7, created_at="2022-03-02")
BATCHES = [
    [FIRST_TWEET, SECOND_TWEET],
    [
        FIRST_TWEET,
        tweet(1, "peace", hour=49, retweet_count=8, hashtags=serialize_hashtags("Aid")),
    ],
    [
        SECOND_TWEET,
        tweet(1, "stale", hour=1, retweet_count=100),
        tweet(2, None, hour=10, created_at="unknown"),
    ],
    [],
]
EXPECTED_RESULTS = {
    DailySentiment: [(date(2022, 3, 1), 1, 1, 1), (date(2022, 3, 2), 1, 0, 0)],
    HourlyHashtags: [(START, "aid", 2, 1)],
    EngagementPeaks: [
        (date(2022, 3, 1), 8, 4 + 2 * 32**0.5, False),
        (None, 0, 4 + 2 * 32**0.5, False),
    ],
    LatestTweets: [
        (1, BATCHES[1][1]["collected_at"], "peace", 8, None, None, None),
        (2, BATCHES[2][2]["collected_at"], None, None, None, None, None),
    ],
}


def write_batch(input_dir, batch_id):
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        build_arrow_table("tweets", BATCHES[batch_id]),
        input_dir / f"{batch_id}.parquet",
    )


def fail_after_writing(table):
    """Patch the table so the job fails after writing a batch but before Spark commits it to the checkpoint."""
    original_add = table.add

    def add_and_fail(df, batch_id):
        original_add(df, batch_id)
        raise RuntimeError("power cut")

    table.add = add_and_fail


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        (DailySentiment, streams_sql.DAILY_FETCH_SENTIMENT_SQL),
        (EngagementPeaks, streams_sql.CURRENT_ENGAGEMENT_SQL),
    ],
    ids=["daily sentiment", "engagement peaks"],
)
def test_history_is_preserved_after_layer_compaction(
    spark, awkward_dir, tmp_path, kind, statement
):
    job = kind(spark, str(tmp_path))
    result = replay(
        load_table(spark, awkward_dir, "tweets"),
        job,
        deliveries=LAYERS_PER_COMPACTION + 1,
    )
    assert_matches_sql(result, statement, awkward_dir)
