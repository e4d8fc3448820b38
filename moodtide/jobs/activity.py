"""Batch job that ingests raw exports and analyses user activity."""

import logging

from pyspark.sql import DataFrame, SparkSession

from moodtide.jobs.ingest import ingest_fetches
from moodtide.operators.accounts import account_behaviour
from moodtide.operators.engagement import (
    abnormal_interaction_days,
    bursts,
    viral_originals,
)
from moodtide.operators.hashtags import rising_tags
from moodtide.sources.tables import ROWS_PER_FILE, replace_table

log = logging.getLogger(__name__)

ANALYSES = {
    "viral_tweets": viral_originals,
    "interaction_peaks": abnormal_interaction_days,
    "discussion_bursts": bursts,
    "trending_hashtags": rising_tags,
    "user_behaviour_features": account_behaviour,
}


def analyse_activity(
    spark: SparkSession, source: str, output: str, rows_per_file: int = ROWS_PER_FILE
) -> dict[str, DataFrame]:
    """Write the ingested ``fetches`` and each of the ``ANALYSES`` under ``output``, and return the written tables."""
    fetches = ingest_fetches(spark, source, f"{output}/fetches", rows_per_file).tweets
    tables = {
        name: replace_table(analyse(fetches), f"{output}/{name}")
        for name, analyse in ANALYSES.items()
    }
    log.info("Wrote %s to %s", ", ".join(tables), output)
    return {"fetches": fetches, **tables}
