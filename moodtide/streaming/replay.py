"""Replay a stored table through a streaming job to test it on historical data before running it on live input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.sources import filesystem
from moodtide.streaming.base import StreamJob
from moodtide.streaming.sources import arriving_rows
from moodtide.workspace import new_scratch_path

DEFAULT_NUM_BATCHES = 3


def replay(
    df: DataFrame, job: StreamJob, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay ``df`` through a new ``job`` in up to ``deliveries`` batches and return the job's result.

    Rows are assigned round-robin, so duplicates and refetches arrive in different batches and out of order. The job
    stops after each batch and restarts from its checkpoint for the next.
    """
    spark, df = df.sparkSession, df.select(*job.reads)
    staging_path = new_scratch_path(spark, "replay")
    pending_path = f"{staging_path}/waiting"
    source_path = f"{staging_path}/inbox"
    batched_df = df.withColumn(
        "delivery", F.pmod(F.monotonically_increasing_id(), F.lit(deliveries))
    )
    batched_df.write.partitionBy("delivery").parquet(pending_path)
    batch_paths = filesystem.glob_paths(spark, pending_path, "delivery=*")
    if not batch_paths:
        batch_paths = [f"{pending_path}/no-rows"]
        df.write.parquet(batch_paths[0])

    filesystem.make_folder(spark, source_path)
    for batch_index, batch_path in enumerate(batch_paths):
        filesystem.move(spark, batch_path, f"{source_path}/{batch_index}")
        job.catch_up(arriving_rows(spark, source_path, df.schema))
    filesystem.remove_tree(spark, staging_path)
    return job.result()
