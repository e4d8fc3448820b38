"""Tests that skew handling for hot keys and oversized groups exactly matches the naive implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from moodtide.operators import joins, trends
from moodtide.operators.ranking import running_totals
from moodtide.operators.rules import apply_first_matching_rule
from moodtide.operators.tag_pairs import frequent_tag_pairs
from moodtide.workspace import materialize
from tests.builders import build_dataframe, serialize_hashtags, tweet
from tests.compare import assert_same_rows, to_tuples


def build_skewed_dataframe(spark, hot_key, value_col):
    """Build 3,000 rows in which a third share the hot key and a few have a null key."""
    key = F.when(F.col("id") % 3 == 0, hot_key).when(F.col("id") % 50 != 0, F.col("id"))
    return spark.range(3000).select(key.alias("key"), F.col("id").alias(value_col))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join(spark, eager_hot_keys, how):
    skewed_df = build_skewed_dataframe(spark, 7, "row")
    lookup_df = spark.range(20).select((F.col("id") % 10).alias("key"), "id")
    assert joins.find_hot_keys(skewed_df, "key").keys() == {7}
    assert_same_rows(
        joins.lookup_join(skewed_df, lookup_df, "key", how),
        skewed_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("broadcast_limit", [joins.MAX_BROADCAST_BYTES, 0])
def test_join_with_hot_keys_on_both_sides(
    spark, eager_hot_keys, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    left = build_skewed_dataframe(spark, 7, "left")
    right = build_skewed_dataframe(spark, 8, "right")
    assert_same_rows(joins.lookup_join(left, right, "key"), left.join(right, "key"))


def test_tiled_join_distributes_hot_key_across_partitions(spark, separate_partitions):
    left = build_skewed_dataframe(spark, 7, "left").filter("left < 150")
    right = build_skewed_dataframe(spark, 7, "right")
    joined_df = joins.tiled_join(left, right, ["key"], materialize, tile_rows=30)
    assert_same_rows(joined_df, left.join(right, "key"))
    assert (
        joined_df.select("key", F.spark_partition_id())
        .distinct()
        .filter("key = 7")
        .count()
        > 4
    )


def test_reports_count_duplicate_key_matches_without_join_explosion(spark):
    duplicates_df = spark.range(100_000).select(F.lit(1).alias("tweet_id"))
    predictions_df = duplicates_df.withColumn("sentiment", F.lit("neutral"))
    daily_df = trends.sentiment_by_day(
        predictions_df, duplicates_df.withColumn("created_at", F.lit("unknown"))
    )
    assert to_tuples(daily_df) == [(None, 0, 0, 10**10)]


def test_running_totals_across_range_partitions(spark, separate_partitions):
    df = spark.range(5000).select(
        (F.col("id") % 3 == 0).alias("group"), "id", (F.col("id") % 7).alias("n")
    )
    expected = df.withColumn(
        "running_n", F.sum("n").over(Window.partitionBy("group").orderBy(F.desc("id")))
    )
    totals_df = running_totals(df, "group", F.desc("id"), ["n"])
    assert len(totals_df.inputFiles()) > 2
    assert_same_rows(totals_df, expected)


@pytest.mark.parametrize("short_set", [3, 64])
def test_tag_pairs_match_brute_force_counts(spark, short_set):
    rng = random.Random(3)
    tag_names = [f"tag{first}{second}" for first in "abcdef" for second in "abcdefgh"]
    weights = [1 / (1 + rng.randrange(40)) for _ in tag_names]
    tag_sets = [
        set(rng.choices(tag_names, weights, k=size))
        for size in [0, 1, 2, 3, 3] * 300 + [9, 40] * 6
    ]
    tag_sets += (
        [{*tag_names[:3], "fourtimes"}] * 4
        + [{*tag_names[:3], "fivetimes"}] * 4
        + [{tag_names[0], "fivetimes"}]
    )
    tag_counts = Counter(tag for tags in tag_sets for tag in tags)
    pair_counts = Counter(
        pair for tags in tag_sets for pair in combinations(sorted(tags), 2)
    )
    num_tagged_tweets = sum(map(bool, tag_sets))
    tweets_df = build_dataframe(
        spark,
        "tweets",
        [
            tweet(i, hashtags=serialize_hashtags(*tags))
            for i, tags in enumerate(tag_sets)
        ],
    )
    assert_same_rows(
        frequent_tag_pairs(tweets_df, short_set=short_set),
        [
            (
                a,
                b,
                count,
                tag_counts[a],
                tag_counts[b],
                count * num_tagged_tweets / (tag_counts[a] * tag_counts[b]),
            )
            for (a, b), count in pair_counts.items()
            if count >= 5
        ],
    )


def test_overlapping_keywords_and_regex_metacharacters_match_literally(spark):
    rng = random.Random(6)

    def generate_texts(count, max_length):
        return [
            "".join(rng.choices("aab .*(\\d😀\n", k=rng.randint(2, max_length)))
            for _ in range(count)
        ]

    rules = [
        (rule_id, keyword, rng.choice([None, "en", "de"]), keyword)
        for rule_id, keyword in enumerate(generate_texts(150, 4))
    ]
    rows = [(text, rng.choice(["en", "pl"])) for text in generate_texts(500, 14)]
    rules_df = spark.createDataFrame(
        rules, "rule_id long, keyword string, scope string, outcome string"
    )
    expected_rule_ids = [
        next(
            (
                rule_id
                for rule_id, keyword, rule_scope, _ in rules
                if keyword in text and rule_scope in (None, scope)
            ),
            None,
        )
        for text, scope in rows
    ]
    result = apply_first_matching_rule(
        spark.createDataFrame(rows, ["text", "scope"]), rules_df
    ).drop("outcome")
    assert_same_rows(
        result, [(*row, rule_id) for row, rule_id in zip(rows, expected_rule_ids)]
    )


def test_oversized_rule_table_is_applied_in_chunks(spark):
    keywords = ["ab", "bc", "abc", "c", "ca", "bb"]
    rules_df = spark.createDataFrame(
        [
            (10 - i, keyword.upper(), None, keyword)
            for i, keyword in enumerate(keywords)
        ],
        "rule_id long, keyword string, scope string, outcome string",
    )
    texts = ["abc", "xabx", "cab", "abbc", "none", ""]
    result = apply_first_matching_rule(
        spark.createDataFrame([(text, "en") for text in texts], ["text", "scope"]),
        rules_df,
        30,
    )
    expected = {
        text: next((keyword for keyword in reversed(keywords) if keyword in text), None)
        for text in texts
    }
    assert dict(result.select("text", "outcome").collect()) == expected


def test_aqe_skew_join_splits_low_frequency_key_with_large_payload(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "10000")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
    )
    is_skewed = F.col("id") % (2 * joins.MAX_HOT_KEYS) == 0
    large_payload = F.array_join(
        F.transform(
            F.sequence("id", F.col("id") + 200), lambda n: F.sha1(n.cast("string"))
        ),
        "",
    )
    tweet_id = F.when(is_skewed, 0).otherwise(F.col("id"))
    created_at = F.when(is_skewed, large_payload)
    tweets_df = session.range(100_000).select(
        tweet_id.alias("tweet_id"), created_at.alias("created_at")
    )
    predictions_df = session.range(9).select(
        F.col("id").alias("tweet_id"), F.hex("id").alias("sentiment")
    )
    daily_df = trends.sentiment_by_day(predictions_df.repartition(2), tweets_df)
    daily_df.collect()
    daily_df.explain()
    assert "skew=true" in capsys.readouterr().out
