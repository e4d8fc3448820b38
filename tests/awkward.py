"""Edge-case input tables. All data, including the malformed text, is synthetic."""

import json
import random

from tests.builders import START, serialize_hashtags, record, tweet

WORDS = (
    "war",
    "Peace",
    "toward",
    "hope",
    "МИР",
    "війна",
    "pokój",
    "Töten",
    "city",
    "note",
    "the",
    "2022",
    "!!!",
    "🙂",
    "http://t.example/war",
    "@ana",
    "@Bo_1",
    "@cy",
    "@dee",
    "@eli",
    "@",
    "http",
    "a\tb",
    "x\ny",
    "İz",
    "日本語",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    "  ",
    "!!!",
    "http://t.example/a",
    "@ana",
    "RT @ana: Same words",
    "same WORDS!",
    "rt ",
    "RT @",
)
TIMESTAMPS = (
    None,
    "",
    "unknown",
    "2022",
    "2022-04",
    "2022-3-9",
    "2022-02-30 10:00:00",
    " 2022-03-05 23:30:00 ",
    "2022-03-05T23:30:00-05:00",
    "2022-03-06T00:10:00.5Z",
    "2022-03-07 25:00:00",
    "2022-03-08Tlater",
    "2022-06-01 10:00:00",
    "2022-03-09x",
    "27/04/2022 18:05",
)
PLACES = (
    None,
    "",
    " ",
    "Kyiv",
    "Germany",
    "MILWAUKEE",
    "Kraków",
    "Москва",
    " Sydney",
    "sydney ",
    "Paris",
    "St. Oz",
)
TAGS = (
    "Aid",
    "AID",
    "Convoy",
    "Covid19News",
    "G20",
    "Новини",
    "#Hash",
    "text",
    "Zebra",
    "𝐀𝐁𝐂",
    "ｚｚｚ",
    "one",
    "two",
)
EDGE_CASE_HASHTAGS = (
    None,
    "",
    "[]",
    "{text:Abc, text: Def}",
    '[{"text": "Aid", "indices": [1, 2]}]',
    "[{'text': 'Cut",
)
LANGUAGES = (
    "en",
    "en",
    "en",
    "en",
    "de",
    "uk",
    "ru",
    "pl",
    "fr",
    "EN",
    "en ",
    "",
    None,
)
IDS = (
    "7",
    "007",
    str(2**63 - 1),
    str(2**63),
    "",
    "-3",
    " 4",
    "1.52e+17",
    "²",
    "12\n",
    "1001",
    "1002",
)
COUNTS = (
    "12.7",
    "-3.9",
    "1e3",
    " 5 ",
    "nan",
    "inf",
    "1,204",
    "1e30",
    "",
    "0x10",
    "7d",
    ".5",
    "+8.",
)
SENTIMENTS = ("neutral", "negative", "positive")


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    tweets = _build_tweets(rng)
    return {
        "tweets": tweets,
        "predictions": _build_predictions(rng, [row["tweet_id"] for row in tweets]),
        "export_rows": _build_export_rows(rng),
        "json_lines": _build_json_lines(rng),
        "file_listing": _build_file_listing(),
        "sentiment_rules": [
            {
                "rule_id": 50 - 7 * index,
                "keyword": keyword,
                "lang": lang,
                "sentiment": rng.choice(SENTIMENTS),
            }
            for index, (keyword, lang) in enumerate(
                [
                    ("e", None),
                    ("WAR", None),
                    ("war", "de"),
                    ("the city", "en"),
                    ("мир", "EN"),
                    (".*", None),
                ]
                + [("", None), (None, "en"), ("hope", None), ("hope", None)]
            )
        ],
        "place_rules": [
            {"rule_id": 9 - index, "keyword": keyword, "country": f"Country {index}"}
            for index, keyword in enumerate(
                ["y", "МОСКВА", " syd", "st.", "s.d", "krakow", "", None]
            )
        ],
    }


def _build_tweets(rng: random.Random) -> list[dict]:
    def generate_text() -> str | None:
        return (
            rng.choice(EDGE_CASE_TEXTS)
            if rng.random() < 0.3
            else " ".join(rng.choices(WORDS, k=4))
        )

    def generate_created_at() -> str | None:
        day = rng.choice(
            [14, 15, 15, 14, 15, 14, 20, 20, 20, *rng.choices(range(1, 32), k=12)]
        )
        return (
            rng.choice(TIMESTAMPS)
            if rng.random() < 0.15
            else f"2022-03-{day:02} {rng.randrange(24):02}:45:00"
        )

    tweet_ids = [*range(1, 300), 2**63 - 1, -(2**63), 0]
    rows = [
        tweet(
            tweet_id,
            generate_text(),
            hour,
            created_at=generate_created_at(),
            location=rng.choice(PLACES),
            hashtags=(
                rng.choice(EDGE_CASE_HASHTAGS)
                if rng.random() < 0.3
                else serialize_hashtags(*rng.choices(TAGS, k=3))
            ),
            retweet_count=rng.choice([None, -1, 0, 0, 1, 2, 3, 3, 5, 8, 13, 900]),
            like_count=rng.choice([None, -1, 4]),
            reply_count=0,
            user_followers=rng.choice([None, 0, -5, 40]),
            lang=rng.choice(LANGUAGES),
            user_id=rng.choice([None, 1, 1, 1, *range(2, 12)]),
            user_name=rng.choice([None, "", "Ana", "bo_1", "cy", "loner"]),
            user_verified=rng.choice([None, None, False, tweet_id % 50 == 0]),
            reply_to_id=rng.choice(
                [
                    None,
                    tweet_id,
                    5000,
                    rng.choice(tweet_ids),
                    *[max(tweet_id - 1, 0)] * 4,
                ]
            ),
        )
        for tweet_id in tweet_ids
        for hour in rng.sample(range(900), rng.choice([1, 1, 2, 3]))
    ]
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return rows


def _build_predictions(rng: random.Random, tweet_ids: list[int]) -> list[dict]:
    scores = (0.1, 0.25, 0.5, 0.5, 0.9, None, float("nan"))
    return [
        {
            "tweet_id": rng.choice([*tweet_ids, *range(9000, 9020)]),
            "sentiment": rng.choice([*SENTIMENTS, *SENTIMENTS, "Mixed"]),
            "label": rng.choice([0.0, 0.0, 1.0, 2.0, 5.0]),
            "prediction": rng.choice([0.0, 1.0, 1.0, 7.0]),
            "probability": rng.choice(
                [None, [], *[rng.choices(scores, k=length) for length in (1, 3, 3, 4)]]
            ),
        }
        for _ in range(400)
    ]


def _build_export_rows(rng: random.Random) -> list[dict]:
    rows = []
    for record_no in range(1, 200):
        fields = record(
            rng.choice(IDS),
            rng.choice([*EDGE_CASE_TEXTS, *WORDS]),
            width=rng.choice([3, 14, 15, 18, 18, 18]),
            lang=rng.choice(LANGUAGES),
            location=rng.choice(PLACES),
            retweet_count=rng.choice(COUNTS),
            user_followers=rng.choice(COUNTS),
        )
        lineage = {
            "file_path": rng.choice(["/in/a.csv", "/in/B.csv", "/in/é.csv"]),
            "record_no": record_no,
        }
        rows.append(
            lineage | {f"c{position}": value for position, value in enumerate(fields)}
        )
    return rows


def _build_json_lines(rng: random.Random) -> list[dict]:
    rows = []
    for line_no in range(1, 300):
        payload = {
            "user": {"lang": "fr", "text": "nested"},
            "tweet_id": rng.choice([*IDS, 5, 2**63 - 1, 2**63, -1, 5.0, None, True]),
            "text": rng.choice([*EDGE_CASE_TEXTS, *WORDS]),
            "lang": rng.choice(LANGUAGES),
            "location": rng.choice(PLACES),
            "retweet_count": rng.choice([*COUNTS, 3, 2.9, None, True, [1], {"n": 1}]),
        }
        line = json.dumps(payload, ensure_ascii=line_no % 2 == 0)
        malformed_lines = [
            "",
            "notice",
            "null",
            line[:-1],
            f"[{line}]",
            f"{line} x",
            line + line,
            f"{line},{line}",
        ]
        line = (
            rng.choice(malformed_lines)
            if rng.random() < 0.3
            else rng.choice([line, f"  {line} "])
        )
        rows.append({"file_path": "/in/feed.jsonl", "line_no": line_no, "line": line})
    return rows


def _build_file_listing() -> list[dict]:
    sizes_by_path = {
        "/data/raw/a.gzip": 2**33,
        "/data/raw/deep/er/b.gz": 0,
        "/data/raw/c.GZIP": 5,
        "/data/raw/a.gzip.crc": 7,
        "/data/raw/x_SUCCESS_y/d.gz": 11,
        "/data/raw_old/e.gz": 13,
        "/data/processed/clean_tweets/part 1.parquet": 2**31,
        "/data/processed/clean_tweets/_SUCCESS": 0,
        "/data/processed/clean_tweets_v2/f": 17,
        "/data//doubled/g": 19,
        "/top": 23,
        "relative/h.gz": 29,
        "bare": 31,
    }
    return [
        {"path": path, "size_bytes": size, "modified_at": START}
        for path, size in sizes_by_path.items()
    ]
