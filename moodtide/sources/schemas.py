"""Schema definitions for the input tables."""

from pyspark.sql import DataFrame

TYPED_TWEET = (
    "tweet_id bigint, text string, created_at string, location string, hashtags string, retweet_count bigint, "
    "user_followers bigint, lang string"
)
TWEETS = (
    f"{TYPED_TWEET}, user_id bigint, user_name string, user_verified boolean, "
    "like_count bigint, reply_count bigint, reply_to_id bigint, collected_at timestamp_ltz"
)
PREDICTIONS = "tweet_id bigint, sentiment string, prediction double, label double, probability array<double>"
EXPORT_FILES = "path string, modified_at timestamp_ltz, content binary"
RECORD_POSITIONS = tuple(range(18))
EXPORT_ROWS = "file_path string, record_no bigint, " + ", ".join(
    f"c{index} string" for index in RECORD_POSITIONS
)
JSON_LINES = "file_path string, line_no bigint, line string"
FILE_LISTING = "path string, size_bytes bigint, modified_at timestamp_ltz"
SENTIMENT_RULES = "rule_id bigint, lang string, keyword string, sentiment string"
PLACE_RULES = "rule_id bigint, keyword string, country string"
FALSE_CLAIMS = "claim_id bigint, claim string"

SCHEMAS_BY_TABLE = {
    "tweets": TWEETS,
    "predictions": PREDICTIONS,
    "export_files": EXPORT_FILES,
    "export_rows": EXPORT_ROWS,
    "json_lines": JSON_LINES,
    "file_listing": FILE_LISTING,
    "sentiment_rules": SENTIMENT_RULES,
    "place_rules": PLACE_RULES,
    "false_claims": FALSE_CLAIMS,
}

# Exported tweet fields, mapped to their zero-based position in a CSV record.
FIELD_POSITIONS = {
    "tweet_id": 9,
    "text": 12,
    "created_at": 10,
    "location": 4,
    "hashtags": 13,
    "retweet_count": 11,
    "user_followers": 6,
    "lang": 14,
}
TWEET_FIELDS = tuple(FIELD_POSITIONS)
ACTIVITY_POSITIONS = {
    "user_id": 1,
    "user_name": 2,
    "like_count": 16,
    "collected_at": 17,
}
PREDICTION_FIELDS = ("tweet_id", "sentiment", "prediction", "label")


def get_lineage_columns(df: DataFrame) -> list[str]:
    """Return the columns of ``df`` that identify a row's source file and its position in that file."""
    return [
        name for name in ("file_path", "record_no", "line_no") if name in df.columns
    ]
