"""Tests for activity and storage analyses on small inputs with hand-computed expected results."""

from datetime import date
from statistics import mean, stdev

from moodtide.operators import engagement, spread, storage
from moodtide.operators.accounts import account_behaviour
from moodtide.operators.coordination import coordinated_messages
from moodtide.operators.hashtags import rising_tags, top_tags_on_peak_days
from moodtide.plans.opinion import sentiment_rolling_trend
from tests.builders import build_dataframe, serialize_hashtags, tweet, write_tables
from tests.compare import assert_same_rows


def march_date(day):
    return date(2022, 3, day)


def build_tweets(spark, rows):
    """Build a tweets DataFrame from (day of March or None, extra fields) pairs, with IDs starting at 0."""
    records = [
        {"created_at": day and str(march_date(day))} | fields for day, fields in rows
    ]
    return build_dataframe(
        spark,
        "tweets",
        [tweet(tweet_id, **fields) for tweet_id, fields in enumerate(records)],
    )


def threshold(values):
    return mean(values) + 2 * stdev(values)


def test_bursts_split_on_gaps_and_break_peak_ties_by_earliest_date(spark):
    volumes = {day: 1 for day in range(5, 32)} | {1: 20, 2: 20, 4: 21, None: 99}
    tweets_df = build_tweets(
        spark, [(day, {}) for day, volume in volumes.items() for _ in range(volume)]
    )
    expected = [
        (march_date(1), march_date(2), 2, 40, march_date(1), 20),
        (march_date(4), march_date(4), 1, 21, march_date(4), 21),
    ]
    assert_same_rows(engagement.bursts(tweets_df), expected)


def test_peaks_are_detected_per_interaction_type(spark):
    rows = [
        (day, {"retweet_count": 3, "like_count": 100 if day == 9 else None})
        for day in range(1, 20, 2)
    ]
    peaks_df = engagement.abnormal_interaction_days(
        build_tweets(spark, [*rows, (None, {"retweet_count": 10**6})])
    )
    assert_same_rows(
        peaks_df, [(march_date(9), "like", 100, 10 + 2 * 1000**0.5, 90 / 1000**0.5)]
    )


def test_viral_threshold_excludes_retweets_and_null_counts(spark):
    counts = [1] * 18 + [50, 50]
    rows = [
        (1, {"retweet_count": count, "user_followers": 10 * (n % 2)})
        for n, count in enumerate(counts)
    ]
    rows += [
        (1, {"text": "RT @ana: hi", "retweet_count": 999}),
        (1, {}),
        (3, {"retweet_count": 999}),
    ]
    viral_df = engagement.viral_originals(build_tweets(spark, rows))
    assert_same_rows(
        viral_df,
        [
            (n, march_date(1), None, 50, threshold(counts), ratio)
            for n, ratio in [(18, None), (19, 5.0)]
        ],
    )


def test_cascades_include_posts_with_null_dates(spark):
    posts = [(1, 1), (3, 1), (1, 2), (4, 3), (None, 3), (None, 4), (None, 5), (2, None)]
    rows = [(day, {"user_id": user, "user_followers": 10}) for day, user in posts]
    rows += [(1, {"user_id": user, "text": "only four"}) for user in range(4)]
    expected = [
        ("plain note", march_date(1), 2, 20, 2),
        ("plain note", march_date(4), 1, 10, 3),
        ("plain note", None, 2, 20, 5),
    ]
    assert_same_rows(spread.cascades(build_tweets(spark, rows)), expected)


def test_flags_coordinated_campaign_but_not_organic_negative_message(spark):
    posts = [("slogan one", user, f"01 23:5{user}:00") for user in range(5)]
    posts += [
        ("slogan two", 0, "05 22:30:00"),
        ("slogan two", 1, "06 01:30:00"),
        ("slogan two", 2, "06 04:30:01"),
    ]
    posts += [
        ("slogan two", 3, "09 10:00:00"),
        ("slogan two", 4, "09 10:00:00"),
        ("slogan two", None, "06 04:30:00"),
    ]
    posts += [
        ("i hate this war", user, f"1{user // 2} 10:00:00") for user in range(10, 14)
    ]
    posts += [
        ("i hate this war", 14, "no time"),
        *[("i hate this war", 0, "20 10:00:00")] * 2,
    ]
    rows = [
        (1, {"text": text, "user_id": user, "created_at": f"2022-03-{time}"})
        for text, user, time in posts
    ]
    expected = [
        ("slogan one", 5, 5, 4, True),
        ("slogan two", 5, 4, 4, True),
        ("i hate this war", 6, 4, 0, False),
    ]
    assert_same_rows(coordinated_messages(build_tweets(spark, rows)), expected)


def test_rising_tags_are_compared_with_previous_calendar_week(spark):
    posts = [
        (7, "aid aid bus"),
        (13, "bus aid"),
        (14, "aid cat"),
        (28, "cat"),
        (None, "dog"),
    ]
    rising_df = rising_tags(
        build_tweets(
            spark,
            [
                (day, {"hashtags": serialize_hashtags(*tags.split())})
                for day, tags in posts
            ],
        )
    )
    expected = [(march_date(7), "aid", 1, 2, 0, 2), (march_date(7), "bus", 2, 2, 0, 2)]
    expected += [
        (march_date(14), "cat", 1, 1, 0, 1),
        (march_date(28), "cat", 1, 1, 0, 1),
    ]
    assert_same_rows(
        rising_df.select(
            "week", "tag", "position", "tweets", "previous_tweets", "gain"
        ),
        expected,
    )


def test_peak_day_tags_are_ranked_by_retweets(spark):
    posts = [
        (20, 50, "bus aid aid"),
        (20, None, "cat bus"),
        (None, 999, "dog"),
        *[(n, 1, "dog") for n in range(1, 10)],
    ]
    rows = [
        (day, {"retweet_count": count, "hashtags": serialize_hashtags(*tags.split())})
        for day, count, tags in posts
    ]
    ranked_df = top_tags_on_peak_days(build_tweets(spark, rows)).select(
        "date", "tag", "position", "tweets", "retweets"
    )
    assert_same_rows(
        ranked_df,
        [
            (march_date(20), "aid", 1, 1, 50),
            (march_date(20), "bus", 2, 2, 50),
            (march_date(20), "cat", 3, 1, 0),
        ],
    )


def test_rolling_sentiment_trend_fills_date_gaps(spark, tmp_path):
    posts = [
        (march_date(1), "war"),
        (march_date(1), "hope"),
        (march_date(1), "hope"),
        (march_date(9), "war"),
        ("never", "war"),
    ]
    tweets = [tweet(1, text, created_at=str(created_at)) for created_at, text in posts]
    expected = [
        (march_date(day), 3 * (day == 1), 3, 2 / 3, 1 / 3) for day in range(1, 8)
    ]
    expected += [(march_date(8), 0, 0, None, None), (march_date(9), 1, 1, 0.0, 1.0)]
    assert_same_rows(
        sentiment_rolling_trend(spark, write_tables(tmp_path, {"tweets": tweets})),
        expected,
    )


def test_account_behaviour_metrics(spark):
    active_user_posts = [
        (1, {"text": "RT @a: b", "retweet_count": -1}),
        (1, {"text": None, "retweet_count": 4, "like_count": 6}),
    ]
    active_user_posts += [
        (5, {"reply_to_id": 1, "user_followers": 9}),
        (None, {"user_verified": True, "user_followers": 2}),
    ]
    rows = [(day, fields | {"user_id": 1}) for day, fields in active_user_posts] + [
        (None, {"user_id": 2}),
        (1, {}),
    ]
    expected = [
        (1, 4, 2, 2, 0.25, 0.25, 1.5, 6.0, 9, True),
        (2, 1, 0, 0, 0.0, 0.0, None, None, None, False),
    ]
    assert_same_rows(account_behaviour(build_tweets(spark, rows)), expected)


def test_folder_totals_aggregate_files_recursively(spark):
    sizes = {
        "/a/b/c.gz": 5,
        "/a/b/d.GZ": 7,
        "/a/e.gzip": 0,
        "/a/_SUCCESS/f": 1,
        "/a/g.crc": 1,
        "/top": 1,
    }
    listing_df = build_dataframe(
        spark,
        "file_listing",
        [{"path": path, "size_bytes": size} for path, size in sizes.items()],
    )
    assert_same_rows(
        storage.folder_totals(listing_df), [("/a", 3, 12, 2, 5), ("/a/b", 2, 12, 1, 5)]
    )
