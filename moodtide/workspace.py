"""Intermediate tables in the cluster's shared directory.

Results that are reused, or that end an iteration of an iterative algorithm, are materialized as Parquet under
``spark.checkpoint.dir``. They then survive executor loss, and the optimizer has accurate size statistics for them.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from moodtide.errors import InputError
from moodtide.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame, str], DataFrame]

_LOCAL_MASTER = re.compile(r"local(\[.*\])?")
_RUN_NAME = f"moodtide-{uuid.uuid4().hex}"
_run_folders: set[str] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not _LOCAL_MASTER.fullmatch(sc.master):
        raise InputError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can read and write."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="moodtide-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in this process's scratch directory on shared storage, which is deleted on exit."""
    run_folder = f"{get_shared_folder(spark)}/{_RUN_NAME}"
    if run_folder not in _run_folders:
        filesystem.make_temp_folder(spark, run_folder)
        _run_folders.add(run_folder)
    return f"{run_folder}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back, truncating its lineage."""
    return _store(frame, new_scratch_path(frame.sparkSession, name))


class IterationCheckpoints:
    """Checkpoints for a loop in which each iteration needs at most the previous one. Only the latest is retained."""

    def __init__(self, name: str):
        self.name = name
        self._folder: str | None = None

    def store(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame`` and delete the previous checkpoint, invalidating the DataFrame returned for it."""
        folder = new_scratch_path(frame.sparkSession, self.name)
        checkpoint_df = _store(frame, folder)
        if self._folder:
            filesystem.remove_tree(frame.sparkSession, self._folder)
        self._folder = folder
        return checkpoint_df


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    folder = new_scratch_path(spark, "temporary")
    try:
        yield lambda frame, name: _store(
            frame, f"{folder}/{name}-{uuid.uuid4().hex[:12]}"
        )
    finally:
        filesystem.remove_tree(spark, folder)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of executor shuffle files for materialized results. Spark's periodic GC runs every 30 minutes."""
    spark.range(
        0
    ).collect()  # The session holds a reference to its latest query until another one runs.
    spark._jvm.System.gc()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch tables immediately. DataFrames that still read from them become invalid."""
    while _run_folders:
        filesystem.remove_tree(spark, _run_folders.pop())


def _store(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
