"""Recursive file listing, distributed across the executors.

Spark's file sources skip empty files and names that start with ``.`` or ``_``, which a storage audit has to count.
Executors access files through Arrow's file systems: local or mounted directories, HDFS, S3, GCS and Azure.
"""

import io
import re
from collections.abc import Iterator
from functools import reduce
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from moodtide.sources.filesystem import qualify_path
from moodtide.workspace import materialize

_ENTRIES_PER_BATCH = 8192
_ENTRY_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("size_bytes", pa.int64()),
        ("modified_at", pa.timestamp("us", tz="UTC")),
        ("is_folder", pa.bool_()),
    ]
)
_REMOTE_URI_PATTERN = re.compile(r"(?!file:)(\w+://[^/]*)(.*)", re.DOTALL)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List ``path``, ``size_bytes`` and ``modified_at`` for every file under ``folder``; empty if it does not exist.

    The tree is traversed breadth-first, with each level's directories listed in parallel across the cluster.
    """
    folders_df = spark.range(1).select(
        F.lit(qualify_path(spark, folder).rstrip("/")).alias("path")
    )
    level_dfs = []
    while not folders_df.isEmpty():
        partitioned_df = folders_df.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        level_dfs.append(
            materialize(
                partitioned_df.mapInArrow(
                    _list_batches, from_arrow_schema(_ENTRY_SCHEMA)
                ),
                "listing",
            )
        )
        folders_df = level_dfs[-1].where("is_folder").select("path")
    return (
        reduce(DataFrame.unionByName, level_dfs)
        .where(~F.col("is_folder"))
        .drop("is_folder")
    )


def open_file(uri: str) -> BinaryIO:
    """Open a file as a seekable binary stream inside a task."""
    file_system, path = _resolve_filesystem(uri)
    return io.BufferedReader(file_system.open_input_file(path), buffer_size=4 * 1024**2)


def _list_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (
        entry
        for batch in batches
        for folder in batch["path"].to_pylist()
        for entry in _list_folder(folder)
    )
    for chunk in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), schema=_ENTRY_SCHEMA)


def _list_folder(folder: str) -> Iterator[tuple]:
    file_system, path = _resolve_filesystem(f"{folder}/")
    for entry in file_system.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        if entry.type in (fs.FileType.File, fs.FileType.Directory):
            yield f"{folder}/{entry.base_name}", entry.size, entry.mtime, not entry.is_file


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Spark path or URI to an Arrow file system and a path within it."""
    remote_match = _REMOTE_URI_PATTERN.fullmatch(uri)
    if not remote_match:
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    root_uri, path = remote_match.groups()
    file_system, bucket = fs.FileSystem.from_uri(
        root_uri.replace("s3a://", "s3://") + "/"
    )
    return file_system, bucket.rstrip("/") + path
