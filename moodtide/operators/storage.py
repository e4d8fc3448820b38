"""Storage usage metrics from a file listing with ``path`` and ``size_bytes``. Path matching is case-sensitive."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.functions.columns import sum_or_zero, sum_columns

# Default storage layout and file extensions of compressed exports.
RAW_FOLDER = "/data/raw"
PROCESSED_FOLDER = "/data/processed/clean_tweets"
COMPRESSED_SUFFIXES = (".gzip", ".gz")

Suffixes = str | Sequence[str] | None

_BYTES_PER_GB = 1024**3


def has_suffix(suffixes: Suffixes) -> Column:
    """Return whether ``path`` ends with any of ``suffixes`` (a string or a sequence); always true if none are given."""
    if not suffixes:
        return F.lit(True)
    suffix_list = [suffixes] if isinstance(suffixes, str) else suffixes
    return reduce(
        operator.or_, (F.col("path").endswith(suffix) for suffix in suffix_list)
    )


def data_files(listing: DataFrame, suffixes: Suffixes = None) -> DataFrame:
    """Return files matching ``suffixes``, excluding success markers and checksums. Empty files are included."""
    path = F.col("path")
    return listing.filter(
        ~path.contains("_SUCCESS") & ~path.endswith(".crc") & has_suffix(suffixes)
    )


def filter_under_folder(listing: DataFrame, folder: str) -> DataFrame:
    """Return files under ``folder`` recursively, excluding sibling folders that only share its name prefix."""
    return listing.filter(F.col("path").startswith(folder.rstrip("/") + "/"))


def size_reduction(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Compare raw and processed file counts and sizes in one row. Percentages are null if the raw size is 0."""
    combined = raw.select("size_bytes", F.lit("raw").alias("side")).unionByName(
        processed.select("size_bytes", F.lit("processed").alias("side"))
    )
    agg_exprs = []
    for side in ("raw", "processed"):
        file_count, total_bytes = _file_size_aggregates(
            F.col("side") == side, f"{side}_"
        )
        agg_exprs += [
            file_count,
            total_bytes,
            (total_bytes / _BYTES_PER_GB).alias(f"{side}_gb"),
        ]
    remaining_pct = F.try_divide(100.0 * F.col("processed_bytes"), "raw_bytes")
    return combined.agg(*agg_exprs).withColumns(
        {"remaining_pct": remaining_pct, "reduction_pct": 100.0 - remaining_pct}
    )


def folder_totals(listing: DataFrame) -> DataFrame:
    """Return recursive file counts and sizes per folder, both overall and for compressed exports.

    Files are pre-aggregated by direct parent, so only the subtotals are exploded to ancestor folders.
    """
    parent = F.left(
        "path", F.length("path") - F.length(F.substring_index("path", "/", -1)) - 1
    )
    parent_totals = (
        data_files(listing)
        .groupBy(parent.alias("parent"))
        .agg(
            *_file_size_aggregates(F.lit(True), ""),
            *_file_size_aggregates(has_suffix(COMPRESSED_SUFFIXES), "gzip_"),
        )
    )
    metric_cols = parent_totals.columns[1:]
    depths = F.sequence(F.lit(1), F.size(F.split("parent", "/")))
    return (
        parent_totals.withColumn("depth", F.explode(depths))
        .withColumn("folder", F.expr("substring_index(parent, '/', depth)"))
        .filter(F.col("folder") != "")
        .groupBy("folder")
        .agg(*sum_columns(*metric_cols))
    )


def _file_size_aggregates(condition: Column, prefix: str) -> tuple[Column, Column]:
    total_bytes = sum_or_zero(F.when(condition, F.col("size_bytes")))
    return F.count_if(condition).alias(f"{prefix}files"), total_bytes.alias(
        f"{prefix}bytes"
    )
