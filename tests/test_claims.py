"""Tests for matching false claims and tracking their spread. All claims and tweets are synthetic."""

import random
from datetime import date
from itertools import pairwise, product

from moodtide.operators.claims import false_claim_spread, match_claims
from tests.builders import build_dataframe, tweet
from tests.compare import assert_same_rows


def test_claim_matching_agrees_with_brute_force(spark, eager_hot_keys):
    rng = random.Random(5)

    def generate_texts(count):
        return [
            " ".join(rng.choices("aaaaaabbbccdefg", k=rng.randint(1, 12)))
            for _ in range(count)
        ]

    messages = sorted(set(generate_texts(900)))
    claims = list(enumerate(generate_texts(120)))
    expected = []
    for (claim_id, claim), message in product(claims, messages):
        claim_bigrams = set(pairwise(claim.split()))
        message_bigrams = set(pairwise(message.split()))
        if (
            len(claim_bigrams & message_bigrams) >= 4
            and (
                overlap := len(claim_bigrams & message_bigrams)
                / min(len(claim_bigrams), len(message_bigrams))
            )
            >= 0.6
        ):
            expected.append((claim_id, message, overlap))
    claims_df = spark.createDataFrame(
        [*claims, (-1, None), (-2, "!!!")], "claim_id long, claim string"
    )
    assert_same_rows(
        match_claims(spark.createDataFrame(zip(messages), ["message"]), claims_df),
        expected,
    )


def test_claim_spread_is_tracked_across_text_variants(spark):
    posts = [
        (1, 1, "The old bridge was painted green overnight"),
        (2, 1, "RT @ana: The old bridge was painted green overnight"),
        (2, 3, "Look! the old bridge was painted GREEN http://t.example/1"),
        (3, 3, "look, the old bridge was painted green"),
        (4, 4, "only one says the old bridge was painted green overnight"),
        (5, 2, "the old town is green"),
        (6, 2, "the old town is green"),
    ]
    tweets = [
        tweet(
            tweet_id,
            text,
            user_id=user,
            user_followers=10 * user,
            created_at=f"2022-03-0{day}",
        )
        for tweet_id, (user, day, text) in enumerate(posts)
    ]
    claims = [
        (7, "The old bridge was painted green overnight."),
        (8, "Nobody says this."),
    ]
    spread_df = false_claim_spread(
        build_dataframe(spark, "tweets", tweets),
        spark.createDataFrame(claims, ["claim_id", "claim"]),
        2,
    )
    assert_same_rows(
        spread_df, [(7, date(2022, 3, 1), 2, 30, 2), (7, date(2022, 3, 3), 1, 30, 3)]
    )
