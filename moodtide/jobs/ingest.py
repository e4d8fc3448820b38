"""Batch ingestion of raw exports."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.operators.cleaning import clean_tweets
from moodtide.operators.records import (
    ACCEPTED,
    clean_tweets_from_files,
    fetches_from_files,
    record_verdict,
    type_json_lines,
)
from moodtide.sources.exports import open_exports
from moodtide.sources.json_lines import read_json_lines
from moodtide.sources.schemas import TWEET_FIELDS
from moodtide.sources.tables import (
    ROWS_PER_FILE,
    check_inputs_outside_output,
    replace_table,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """Clean tweets read back from the output directory, with row counts per language."""

    tweets: DataFrame
    rows_by_language: dict[str, int]

    @property
    def rows(self) -> int:
        return sum(self.rows_by_language.values())


def ingest_exports(
    spark: SparkSession, source: str, output: str, rows_per_file: int = ROWS_PER_FILE
) -> IngestResult:
    """Ingest compressed CSV exports from all subdirectories of ``source``, or from a table of files, as clean tweets.

    Unreadable files are skipped. If ``source`` cannot be listed, the job fails before modifying ``output``.
    """
    clean_df = clean_tweets_from_files(open_exports(spark, source))
    return _write_and_count(
        clean_df.select(*TWEET_FIELDS, "text_clean"), source, output, rows_per_file
    )


def ingest_fetches(
    spark: SparkSession, source: str, output: str, rows_per_file: int = ROWS_PER_FILE
) -> IngestResult:
    """Like ``ingest_exports``, but keep the author, likes and fetch time required by the activity analyses."""
    return _write_and_count(
        fetches_from_files(open_exports(spark, source)), source, output, rows_per_file
    )


def ingest_json(
    spark: SparkSession, source: str, output: str, rows_per_file: int = ROWS_PER_FILE
) -> IngestResult:
    """Ingest JSON lines into the clean tweet table, keeping lineage columns. Malformed lines are skipped."""
    clean_df = clean_tweets(type_json_lines(read_json_lines(spark, source)))
    return _write_and_count(clean_df, source, output, rows_per_file)


def validate_records(records: DataFrame, output: str) -> DataFrame:
    """Write positional records with their ``verdict`` to the ``outcome=accepted`` or ``outcome=rejected`` partition."""
    validated_df = records.withColumn("verdict", record_verdict())
    outcome = F.when(F.col("verdict") == ACCEPTED, "accepted").otherwise("rejected")
    written_df = replace_table(
        validated_df.withColumn("outcome", outcome), output, partition_by=["outcome"]
    )
    log.info("Records per verdict: %s", _count_rows_by(written_df, "verdict"))
    return written_df


def _write_and_count(
    clean_df: DataFrame, source: str, output: str, rows_per_file: int
) -> IngestResult:
    check_inputs_outside_output(clean_df.sparkSession, [source], output)
    written_df = replace_table(clean_df, output, rows_per_file=rows_per_file)
    result = IngestResult(written_df, _count_rows_by(written_df, "lang"))
    log.info(
        "Wrote %d clean tweets to %s: %s", result.rows, output, result.rows_by_language
    )
    return result


def _count_rows_by(df: DataFrame, column: str) -> dict[str, int]:
    """Collect row counts grouped by a low-cardinality column."""
    return dict(sorted(df.groupBy(column).count().collect()))
