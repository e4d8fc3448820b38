"""Storage usage and compaction queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.jobs.monthly_store import MonthlyStore
from moodtide.operators import storage
from moodtide.sources.tables import load_table
from moodtide.streaming.replay import DEFAULT_NUM_BATCHES
from moodtide.workspace import new_scratch_path


def storage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare file counts and sizes of the raw exports and cleaned tweets, and report the size reduction."""
    listing = load_table(spark, data_dir, "file_listing")
    raw_files = storage.data_files(
        storage.filter_under_folder(listing, storage.RAW_FOLDER),
        storage.COMPRESSED_SUFFIXES,
    )
    return storage.size_reduction(
        raw_files,
        storage.data_files(
            storage.filter_under_folder(listing, storage.PROCESSED_FOLDER)
        ),
    )


def storage_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recursive file counts and sizes per folder, both overall and for compressed exports."""
    return storage.folder_totals(load_table(spark, data_dir, "file_listing"))


def compact_tweet_store(
    spark: SparkSession, data_dir: str, rows_per_file: int = 100_000
) -> DataFrame:
    """Upsert the tweets in batches, compact them into monthly files and return statistics for each month."""
    tweets = load_table(spark, data_dir, "tweets")
    store = MonthlyStore(spark, new_scratch_path(spark, "monthly-store"))
    for batch_id in range(DEFAULT_NUM_BATCHES):
        store.upsert(
            tweets.filter(
                F.pmod(F.xxhash64("collected_at"), F.lit(DEFAULT_NUM_BATCHES))
                == batch_id
            )
        )
    store.compact(rows_per_file)
    return store.monthly_files()
