"""A table of each tweet's latest fetch, with batch upserts and compaction into plain Parquet partitioned by month."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodtide.functions.columns import sum_or_zero, sum_columns
from moodtide.functions.times import parse_local_date
from moodtide.operators.latest import latest_rows
from moodtide.sources import filesystem
from moodtide.sources.schemas import TWEETS
from moodtide.sources.tables import (
    ROWS_PER_FILE,
    STATIC_OVERWRITE_OPTIONS,
    overwrite_table,
)

log = logging.getLogger(__name__)


class MonthlyStore:
    """Merge-on-read table: ``current`` holds the last compacted snapshot, and each later batch has its own directory.

    Reads deduplicate to the latest fetch across directories, so duplicates are harmless. Supports one writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.current = f"{folder}/current"
        self.schema = StructType.fromDDL(TWEETS)
        self._own_deliveries: list[str] = []

    def upsert(self, fetches: DataFrame) -> None:
        """Upsert a batch of fetches. It becomes visible to readers only once fully written."""
        self._own_deliveries.append(f"{self.folder}/delivery-{uuid.uuid4().hex}")
        self._latest(fetches).write.options(**STATIC_OVERWRITE_OPTIONS).parquet(
            self._own_deliveries[-1]
        )

    def read(self) -> DataFrame:
        """Return the latest fetch of each tweet."""
        df = self._scan(*self.deliveries())
        if filesystem.glob_paths(self.spark, self.current, "_SUCCESS"):
            df = df.unionByName(self._scan(self.current).drop("month"))
        return self._latest(df)

    def deliveries(self) -> list[str]:
        """List the directories of committed batches."""
        markers = filesystem.glob_paths(self.spark, self.folder, "delivery-*/_SUCCESS")
        return [marker.removesuffix("/_SUCCESS") for marker in markers]

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Rewrite ``current`` partitioned by ``month``, and delete the batches written by this instance.

        The full table is first staged as another batch, so it stays readable if the run fails at any point. Batches
        from earlier runs are also superseded; they are logged for the store's owner to delete.
        """
        self.upsert(self.read())
        df = self._scan(self._own_deliveries[-1]).withColumn(
            "month", F.trunc(parse_local_date("created_at"), "month")
        )
        num_files = F.ceil(F.count("*") / rows_per_file).alias("files")
        file_counts = F.broadcast(
            df.groupBy(F.col("month").alias("of_month")).agg(num_files)
        )  # One row per calendar month.
        joined_df = df.join(file_counts, F.col("month").eqNullSafe(F.col("of_month")))
        repartitioned_df = joined_df.repartition(
            "month", F.pmod(F.xxhash64("tweet_id"), "files")
        ).select(*df.columns)
        overwrite_table(repartitioned_df, self.current, ["month"], rows_per_file)
        while self._own_deliveries:
            filesystem.remove_tree(self.spark, self._own_deliveries.pop())
        log.info(
            "Compacted %s; superseded folders of earlier runs: %s",
            self.current,
            self.deliveries() or "none",
        )

    def monthly_files(self) -> DataFrame:
        """Summarise each compacted ``month``: tweets, retweets, last fetch, file count and rows in the largest file."""
        compacted_df = self.spark.read.schema(f"{TWEETS}, month date").parquet(
            self.current
        )
        file_stats = compacted_df.groupBy("month", "_metadata.file_path").agg(
            F.count("*").alias("tweets"),
            sum_or_zero("retweet_count").alias("retweets"),
            F.max("collected_at").alias("last_fetch"),
        )
        return file_stats.groupBy("month").agg(
            *sum_columns("tweets", "retweets"),
            F.max("last_fetch").alias("last_fetch"),
            F.count("*").alias("files"),
            F.max(file_stats["tweets"]).alias("largest_file_rows"),
        )

    def _latest(self, fetches: DataFrame) -> DataFrame:
        return latest_rows(fetches, *self.schema.names[1:])

    def _scan(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)
