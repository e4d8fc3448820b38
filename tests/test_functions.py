"""Tests for column expressions on hand-picked and random inputs. All data, including malformed text, is synthetic."""

import random
import re
from contextlib import suppress
from datetime import UTC, date, datetime

import pytest

from moodtide.functions.hashtags import extract_tags
from moodtide.functions.labels import country, keyword_sentiment
from moodtide.functions.lexicon import SENTIMENT_KEYWORDS
from moodtide.functions.sampling import in_sample, assign_split
from moodtide.functions.text import (
    clean,
    extract_mentions,
    strip_repost_marker,
    is_nonempty_after_cleaning,
    tokenize,
)
from moodtide.functions.times import (
    truncate_to_utc_hour,
    parse_utc_timestamp,
    parse_local_date,
)
from moodtide.operators.cleaning import labelled_tweets
from tests.builders import evaluate, build_dataframe, serialize_hashtags, tweet


def assert_evaluates_to(spark, expression, expected):
    assert evaluate(spark, expression, expected) == expected


def random_strings(fragments, count=4000):
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(count)]


def test_cleaning(spark):
    expected = {
        "Peace, NOW!": "peace now ",
        "!!!": " ",
        "@bob hi": " hi",
        "@Олег мир": " олег мир",
        "see http ": "see http",
        "HTTPS://T.CO/x": "",
        "@namehttp://x y": " y",
        "@http://x": " ",
        "a\x0bb\xa0c": "a b c",
        "a×b Żółć": "a×b żółć",
        "  ": "",
        None: None,
    }
    assert_evaluates_to(spark, clean("value"), expected)


def test_cleaning_does_not_truncate_long_text(spark):
    assert_evaluates_to(
        spark, clean("value"), {"a" + "! " * 200_000 + "Ende": "a ende"}
    )


def test_cleaning_matches_python_reference(spark):
    def reference_clean(text):
        stripped = re.sub(
            r"@\w+",
            "",
            re.sub(r"http\S+", "", text.strip(" ").lower(), flags=re.A),
            flags=re.A,
        )
        return re.sub("[^a-z0-9À-ɏЀ-ӿ]+", " ", stripped)

    texts = random_strings(
        [
            "http",
            "HTTP",
            "@",
            " ",
            "\t",
            "\n",
            "\xa0",
            "a",
            "Z",
            "_",
            "Ж",
            "ẞ",
            "İ",
            "Σ",
            "🙂",
            "9",
        ]
    )
    assert_evaluates_to(
        spark, clean("value"), {text: reference_clean(text) for text in texts}
    )
    assert_evaluates_to(
        spark,
        is_nonempty_after_cleaning("value"),
        {text: reference_clean(text) != "" for text in texts},
    )


def test_tokenize(spark):
    assert_evaluates_to(
        spark,
        tokenize("value"),
        {" hi there ": ["", "hi", "there"], " ": [], "a a 1": ["a", "a", "1"]},
    )


def test_extract_mentions_and_strip_repost_marker(spark):
    assert_evaluates_to(
        spark, extract_mentions("value"), {"a@B_1, @@c @Олег": ["b_1", "c"], "none": []}
    )
    assert_evaluates_to(
        spark,
        strip_repost_marker("value"),
        {" rt rt go ": "rt go", "rt": "rt", "art show": "art show"},
    )


def test_keywords_match_substrings_and_positive_takes_precedence(spark):
    expected = {
        "war and peace": "positive",
        "toward": "negative",
        "pokoj": "neutral",
        None: "neutral",
    }
    keyword_cases = {
        f"x{word}x": sentiment
        for sentiment, words in SENTIMENT_KEYWORDS.items()
        for word in words
    }
    assert_evaluates_to(spark, keyword_sentiment("value"), expected | keyword_cases)


def test_custom_keywords_support_phrases(spark):
    tweets_df = build_dataframe(
        spark, "tweets", [tweet(1, "Cease -- fire"), tweet(2, "ceasefire")]
    )
    labelled_df = labelled_tweets(tweets_df, {"positive": ["cease fire"]})
    assert dict(labelled_df.select("tweet_id", "sentiment").collect()) == {
        1: "positive",
        2: "neutral",
    }


def test_custom_keywords_are_matched_literally(spark):
    keywords = {"Côte d'Ivoire": ["d'ivoire", "a\\b", "c.e"], "Nowhere": []}
    expected = {"D'Ivoire": "Côte d'Ivoire", "a\\b": "Côte d'Ivoire", "cde": "Other"}
    assert_evaluates_to(spark, country("value", keywords), expected)


def test_countries_are_matched_in_priority_order(spark):
    expected = {
        "Sunny Kyiv": "Ukraine",
        "Germany": "USA",
        "Canada": "USA",
        "Indiana": "India",
        "Milwaukee": "UK",
        "Deutschland": "Germany",
        "РОССИЯ": "Russia",
        "Kraków": "Other",
        "": "Other",
        None: "Other",
    }
    assert_evaluates_to(spark, country("value"), expected)


def test_extract_tags(spark):
    expected = {
        serialize_hashtags("Aid", "G20", "AID", "Новини"): ["aid", "aid", "новини"],
        serialize_hashtags("Covid19News"): ["covid news"],
        "{text:Abc, text: Def}": ["abc", "text  def"],
        "[]": [],
        "": [],
        None: None,
    }
    assert_evaluates_to(spark, extract_tags("value"), expected)


def test_extract_tags_matches_python_reference_on_malformed_input(spark):
    def reference_extract_tags(text):
        stripped = re.sub(r"\{text:|'text':|'indices':|[{}\[\]':]|[0-9]+", " ", text)
        tokens = [token.strip(" ").lower() for token in stripped.split(",")]
        return [
            token
            for token in tokens
            if len(token) > 2 and token not in ("text", "indices")
        ]

    texts = random_strings(
        [
            "{'text': '",
            "', 'indices': [3, 14]}",
            "]",
            ",",
            " ",
            "'",
            "text",
            ":",
            "{",
            "Aid",
            "42",
        ]
    )
    assert_evaluates_to(
        spark,
        extract_tags("value"),
        {text: reference_extract_tags(text) for text in texts},
    )


def test_dates_are_parsed_without_timezone_conversion(spark):
    invalid_cases = dict.fromkeys(
        [
            "2022-02-30",
            "2022-13",
            "22-02-01",
            "2022-02-01x",
            "2022-02 10:00",
            "now",
            "",
            None,
        ]
    )
    valid_cases = {
        "2022-02-27 23:30:00-05:00": date(2022, 2, 27),
        " 2022-2-7Tlater ": date(2022, 2, 7),
        "2022-02-27T": date(2022, 2, 27),
        "2022-02": date(2022, 2, 1),
        "2022": date(2022, 1, 1),
    }
    assert_evaluates_to(spark, parse_local_date("value"), valid_cases | invalid_cases)


def test_timestamps_without_offset_default_to_utc(spark):
    invalid_cases = dict.fromkeys(
        [
            "2022-03-05",
            "2022-03-05 24:00:00",
            "2022-3-5 10:00:00",
            "2022-03-05 10:00",
            None,
        ]
    )
    valid_cases = {
        "2022-03-05 10:00:00": datetime(2022, 3, 5, 10, tzinfo=UTC),
        " 2022-03-05T10:00:00.25Z ": datetime(
            2022, 3, 5, 10, 0, 0, 250_000, tzinfo=UTC
        ),
        "2022-03-05 01:15:00+03:00": datetime(2022, 3, 4, 22, 15, tzinfo=UTC),
    }
    assert_evaluates_to(
        spark, parse_utc_timestamp("value"), valid_cases | invalid_cases
    )
    assert_evaluates_to(
        spark,
        truncate_to_utc_hour(parse_utc_timestamp("value")),
        {"1969-12-31 23:45:00": datetime(1969, 12, 31, 23, tzinfo=UTC)},
    )


def test_date_and_timestamp_parsing_matches_python_reference(spark):
    def reference_parse_date(text):
        if match := re.fullmatch(
            r"(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?",
            text.strip(" "),
            re.A | re.S,
        ):
            with suppress(ValueError):
                return date(*map(int, match.groups(default="1")))

    def reference_parse_timestamp(text):
        pattern = (
            r"\d{4}-\d\d-\d\d[ T](?!24)\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"
        )
        if match := re.fullmatch(pattern, text.strip(" "), re.A):
            with suppress(ValueError):
                return datetime.fromisoformat(match[0] + ("" if match[2] else "Z"))

    parts = (
        ["", "", "", " ", "\t", "+"],
        ["2022", "2024", "1582", "0999", "0000", "22", "20222", "２０２２"],
        ["-02", "-02", "-10", "-2", "-13", "-00", "-", ""],
        ["-10", "-10", "-29", "-31", "-5", "-00", "-123", ""],
        [" ", " ", "T", "T", "t", "  ", ""],
        [
            "23:59:59",
            "00:00:00",
            "12:30:45",
            "23:59:60",
            "24:00:00",
            "1:00:00",
            "10:00",
            "noon",
            "",
        ],
        ["", "", ".5", ".123456", ".1234567", "."],
        [
            "",
            "",
            "Z",
            "+05:30",
            "-00:00",
            "-18:00",
            "+23:59",
            "+05:60",
            "+0530",
            "z",
            " UTC",
        ],
        ["", "", "", " ", "\n"],
    )
    rng = random.Random(2)
    texts = {"".join(map(rng.choice, parts)) for _ in range(60_000)}
    assert_evaluates_to(
        spark,
        parse_local_date("value"),
        {text: reference_parse_date(text) for text in texts},
    )
    assert_evaluates_to(
        spark,
        parse_utc_timestamp("value"),
        {text: reference_parse_timestamp(text) for text in texts},
    )


def test_sample_and_split_are_unbiased_independent_and_deterministic(spark):
    def sample_and_split(num_partitions, seed):
        ids_df = spark.range(2**60, 2**60 + 200_000 * 4096, 4096, num_partitions)
        return ids_df.select(
            "id",
            in_sample("id", seed=seed).alias("chosen"),
            assign_split("id", seed=seed).alias("side"),
        )

    assignments = sample_and_split(3, 42).toPandas()
    assert assignments.chosen.mean() == pytest.approx(0.005, abs=0.0006)
    assert (assignments.side == "test").mean() == pytest.approx(0.2, abs=0.004)
    assert (assignments[assignments.chosen].side == "test").mean() == pytest.approx(
        0.2, abs=0.05
    )
    assert sample_and_split(7, 42).toPandas().equals(assignments)
    assert not sample_and_split(3, 43).toPandas().equals(assignments)


def test_rejects_invalid_fraction_and_weights(spark):
    with pytest.raises(ValueError, match="fraction"):
        in_sample("id", 1.5)
    with pytest.raises(ValueError, match="weights"):
        assign_split("id", (0, 0))
