"""Test coordination detection on synthetic posts, against brute force and at sizes too large to compare pairwise."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from moodtide import workspace
from moodtide.operators.coordination import coordinated_messages
from tests.builders import build_dataframe, tweet
from tests.compare import assert_same_rows


@pytest.mark.parametrize("min_messages", [1, 2, 3])
def test_coordinated_user_counts_match_brute_force(spark, min_messages):
    rng = random.Random(min_messages)
    messages = [f"this is the message number {i}" for i in range(12)]
    weights = [1 / (1 + rank) for rank in range(12)]
    posts = [
        (text, rng.randrange(50), rng.randrange(24))
        for text in rng.choices(messages, weights, k=260)
    ]
    co_posts = {
        (text, user, other_user)
        for (text, user, hour), (other_text, other_user, other_hour) in permutations(
            posts, 2
        )
        if text == other_text and user != other_user and abs(hour - other_hour) <= 3
    }
    pair_counts = Counter((user, other_user) for _, user, other_user in co_posts)
    close_counts = Counter(text for text, _ in {row[:2] for row in co_posts})
    partnered_counts = Counter(
        text
        for text, _ in {
            row[:2] for row in co_posts if pair_counts[row[1:]] >= min_messages
        }
    )

    tweets = [
        tweet(tweet_id, text, user_id=user, created_at=f"2022-03-01 {hour:02}:00:00")
        for tweet_id, (text, user, hour) in enumerate(posts)
    ]
    result_df = coordinated_messages(
        build_dataframe(spark, "tweets", tweets),
        min_messages=min_messages,
        min_accounts=1,
    )
    assert_same_rows(
        result_df.select("message", "close_users", "partnered_users"),
        [
            (text, close_counts[text], partnered_counts[text])
            for text in {post[0] for post in posts}
        ],
    )


def test_distinguishes_large_campaign_from_viral_message(spark):
    def build_posts(first_user_id, text):
        users_df = spark.range(first_user_id, first_user_id + 50_000).select(
            F.col("id").alias("user_id"), text.alias("text")
        )
        return users_df.withColumn("tweet_id", F.xxhash64("user_id", "text"))

    campaign_df = build_posts(0, F.lit("the first slogan of the day")).union(
        build_posts(0, F.lit("the second slogan of the day"))
    )
    viral_df = build_posts(100_000, F.lit("a joke that everybody likes"))
    noise_text = F.concat(
        F.lit("a note among the friends of "), (F.col("id") % 50_000).cast("string")
    )
    posts_df = (
        campaign_df.union(viral_df)
        .union(build_posts(100_000, noise_text))
        .union(build_posts(200_000, noise_text))
    )
    timestamp = F.lit("2022-03-01 10:00:00")
    tweets_df = posts_df.withColumns(
        {
            "lang": F.lit("en"),
            "created_at": timestamp,
            "collected_at": timestamp.cast("timestamp"),
        }
    )
    assert_same_rows(
        coordinated_messages(tweets_df, min_accounts=2).filter(
            "users > 2 OR is_suspect"
        ),
        [
            ("the first slogan of the day", 50_000, 50_000, 50_000, True),
            ("the second slogan of the day", 50_000, 50_000, 50_000, True),
            ("a joke that everybody likes", 50_000, 50_000, 0, False),
        ],
    )


def test_overlapping_account_groups_do_not_cause_pair_explosion(spark, monkeypatch):
    grid_size = 40
    row_counts = []
    original_store = workspace._store

    def counting_store(df, folder):
        stored_df = original_store(df, folder)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(workspace, "_store", counting_store)
    # Each account posts one message for its grid row and one for its column. Only the first and last share both.
    cells = [divmod(user % grid_size**2, grid_size) for user in range(grid_size**2 + 1)]
    posts = [
        (user, text)
        for user, (row, column) in enumerate(cells)
        for text in (f"row {row}", f"column {column}")
    ]
    tweets = [
        tweet(tweet_id, text, user_id=user, created_at="2022-03-01 10:00:00")
        for tweet_id, (user, text) in enumerate(posts)
    ]
    expected_counts = [
        (grid_size + 1, grid_size + 1, 2),
        *[(grid_size, grid_size, 0)] * (grid_size - 1),
    ]
    assert_same_rows(
        coordinated_messages(build_dataframe(spark, "tweets", tweets)),
        [
            (f"{axis} {i}", *expected_counts[i], False)
            for axis in ("row", "column")
            for i in range(grid_size)
        ],
    )
    assert max(row_counts) <= 2 * len(posts)
