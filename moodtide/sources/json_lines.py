"""Read and parse JSON Lines exports."""

import io
from collections.abc import Iterator
from pathlib import PurePath

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.columns import with_column_no_pushdown
from moodtide.sources import filesystem
from moodtide.sources.listing import list_files, open_file
from moodtide.sources.schemas import JSON_LINES, TWEET_FIELDS
from moodtide.sources.tables import is_parquet, read_with_schema, reading

# Read fields as strings so that IDs keep full precision and a count of the wrong type does not invalidate the line.
_TWEET_STRUCT = (
    "struct<" + ", ".join(f"{field}: string" for field in TWEET_FIELDS) + ">"
)
_WRAPPER_SCHEMA = f"items array<{_TWEET_STRUCT}>, malformed string"
_END_SENTINEL = "end of the wrapped line"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "malformed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_CODECS = {".gz": "gzip", ".gzip": "gzip", ".bz2": "bz2", ".zst": "zstd"}
_BLOCK_CHARS = 1024**2


def read_json_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read raw lines from a folder tree of plain or compressed text files, or from a ``.parquet`` table of lines."""
    if is_parquet(source):
        return read_with_schema(spark, source, JSON_LINES)
    with reading(source):
        visible_file_lines = from_text_files(
            spark.read.text(source, recursiveFileLookup=True)
        )
    if not filesystem.glob_paths(spark, source, "*"):
        return visible_file_lines
    return visible_file_lines.union(
        read_lines_from_paths(list_hidden_files(spark, source))
    )


def from_text_files(text_df: DataFrame) -> DataFrame:
    """Select ``file_path`` and ``line`` from Spark's ``text`` source, omitting line numbers to keep files splittable."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line")
    )


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with the tweet fields as strings, dropping lines that are not exactly one JSON value.

    ``from_json`` ignores trailing content after the first value. To detect it, each line is wrapped in an array and
    followed by a sentinel, which is the second element only if the line contains a single value.
    """
    metadata_columns = [column for column in lines.columns if column != "line"]
    wrapped_json = F.concat(
        F.lit('{"items":['), F.col("line"), F.lit(f',{{"lang":"{_END_SENTINEL}"}}]}}')
    )
    parsed_df = with_column_no_pushdown(
        lines,
        "parsed",
        F.from_json(wrapped_json, _WRAPPER_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    valid_df = parsed_df.filter(
        F.col("parsed.malformed").isNull()
        & (F.get("parsed.items", 1)["lang"] == _END_SENTINEL)
    )
    return valid_df.select(
        *metadata_columns, F.get("parsed.items", 0).alias("tweet")
    ).select(*metadata_columns, "tweet.*")


def list_hidden_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of each file that Spark's reader skips because a path segment starts with ``_`` or ``.``."""
    relative_path = F.substr(
        "path", F.lit(len(filesystem.qualify_path(spark, folder)) + 1)
    )
    return (
        list_files(spark, folder)
        .filter(
            relative_path.rlike(r"/(\.|_(?![^/]*=))") & ~relative_path.endswith(".crc")
        )
        .select("path")
    )


def read_lines_from_paths(files: DataFrame) -> DataFrame:
    """Read each ``path`` in a batch or streaming DataFrame into rows of ``file_path`` and ``line``."""
    repartitioned_df = files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "path"
    )
    return repartitioned_df.mapInArrow(_read_lines, "file_path string, line string")


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        decompressed_stream = pa.input_stream(
            open_file(path), _CODECS.get(PurePath(path).suffix)
        )
        with io.TextIOWrapper(
            decompressed_stream, encoding="utf-8-sig", errors="replace"
        ) as reader:
            while lines := reader.readlines(_BLOCK_CHARS):
                yield pa.record_batch({"file_path": [path] * len(lines), "line": lines})
