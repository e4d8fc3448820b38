"""Ingestion queries that turn raw exports into typed, cleaned tweets."""

from pyspark.sql import DataFrame, SparkSession

from moodtide.jobs.ingest import ingest_exports, ingest_json, validate_records
from moodtide.jobs.store import TweetStore
from moodtide.operators.records import file_report, type_records
from moodtide.sources.exports import open_exports
from moodtide.sources.tables import load_table, table_path
from moodtide.workspace import new_scratch_path


def etl_clean_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the compressed CSV exports and return the cleaned tweet table for the five target languages."""
    return ingest_exports(
        spark,
        table_path(data_dir, "export_files"),
        new_scratch_path(spark, "clean-tweets"),
    ).tweets


def ingest_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON Lines exports and return the cleaned tweet table."""
    return ingest_json(
        spark,
        table_path(data_dir, "json_lines"),
        new_scratch_path(spark, "clean-tweets"),
    ).tweets


def export_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the read status, record count and cleaned tweet count for each export file."""
    return file_report(open_exports(spark, table_path(data_dir, "export_files")))


def type_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse positional records into typed tweet columns, keeping those with a target language and a valid ID."""
    return type_records(load_table(spark, data_dir, "export_rows"))


def validate_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected records separately and return each record's validation result."""
    validated_df = validate_records(
        load_table(spark, data_dir, "export_rows"), new_scratch_path(spark, "validated")
    )
    return validated_df.select("file_path", "record_no", "verdict")


def merge_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store from the existing tweets, upsert the export rows and return the merged table."""
    store = TweetStore(spark, new_scratch_path(spark, "tweet-store"))
    store.create(load_table(spark, data_dir, "tweets"))
    store.merge(load_table(spark, data_dir, "export_rows"))
    return store.read()
