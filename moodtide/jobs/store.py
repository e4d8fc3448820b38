"""A tweet table with batch upserts, where a refetched tweet replaces its previous version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.errors import InputError
from moodtide.operators.latest import deduplicate_tweets, latest_rows
from moodtide.operators.records import type_records
from moodtide.sources.layered import LayeredTable
from moodtide.sources.schemas import TWEET_FIELDS, TYPED_TWEET

_SCHEMA = f"{TYPED_TWEET}, origin string, delivery int"
_VALUE_COLUMNS = [name for name in TWEET_FIELDS if name != "tweet_id"]


class TweetStore:
    """A table keyed by ``tweet_id``. ``origin`` marks each row as kept from the initial load, replaced or inserted."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = LayeredTable(
            spark, path, _SCHEMA, ["tweet_id"], _get_latest_versions
        )

    def exists(self) -> bool:
        """Return whether any batch has been written to the table."""
        return self.table.last_change() >= 0

    def create(self, tweets: DataFrame) -> None:
        """Initialize the table with the latest version of each tweet in ``tweets``."""
        if self.exists():
            raise InputError(f"{self.table.folder} already holds a table.")
        self._add(latest_rows(tweets, *_VALUE_COLUMNS), "kept")

    def merge(self, records: DataFrame) -> None:
        """Upsert positional export records, keeping the last record per id by file path and record number.

        An interrupted merge leaves the table unchanged, and replaying a batch does not change any tweet's values.
        """
        self._add(
            deduplicate_tweets(
                type_records(records),
                F.struct("file_path", "record_no"),
                *_VALUE_COLUMNS,
            ),
            "inserted",
        )

    def read(self) -> DataFrame:
        """Return the current version of every tweet."""
        return self.table.read().drop("delivery")

    def _add(self, tweets: DataFrame, origin: str) -> None:
        batch_id = self.table.last_change() + 1
        self.table.add(
            tweets.withColumns({"origin": F.lit(origin), "delivery": F.lit(batch_id)}),
            batch_id,
        )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest_df = versions.groupBy("tweet_id").agg(
        F.max_by(F.struct(*_VALUE_COLUMNS, "origin", "delivery"), "delivery").alias(
            "row"
        ),
        F.count("*").alias("versions"),
    )
    origin = F.when(F.col("versions") > 1, "replaced").otherwise(F.col("origin"))
    return (
        latest_df.select("tweet_id", "row.*", "versions")
        .withColumn("origin", origin)
        .drop("versions")
    )
