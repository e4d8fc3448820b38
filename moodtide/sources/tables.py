"""Helpers for reading, validating and writing Parquet tables."""

import heapq
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import batched, chain, pairwise
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.errors import InputError
from moodtide.sources import filesystem, schemas
from moodtide.workspace import get_shared_folder

ROWS_PER_FILE = 2_000_000

# Raw data may also contain ``_SUCCESS``, so only this marker identifies an output directory that is safe to overwrite.
OUTPUT_MARKER = "_MOODTIDE_OUTPUT"

# Writer options that guarantee a completed write leaves a ``_SUCCESS`` marker and no files from earlier writes.
STATIC_OVERWRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}

# Maximum number of key ranges a lookup pushes down to the scan, and the number of buckets used to compute them.
MAX_KEY_RANGES = 32
_RANGE_BUCKETS = 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in a data directory."""
    return f"{data_dir}/{name}.parquet"


def is_parquet(path: str) -> bool:
    """Return whether ``path`` has a ``.parquet`` extension."""
    return path.rstrip("/").endswith(".parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the input table ``name`` from a data directory using its declared schema."""
    return read_with_schema(
        spark, table_path(data_dir, name), schemas.SCHEMAS_BY_TABLE[name]
    )


def read_with_schema(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory with an explicit ``schema``. No footers are read until an action runs."""
    with reading(path):
        return spark.read.schema(schema).parquet(path)


def read_table(
    spark: SparkSession, path: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read a Parquet file or directory and validate that it has the ``required`` columns."""
    with reading(path):
        df = spark.read.parquet(path)
    require_columns(df, required, name=path)
    return df


def require_columns(df: DataFrame, required: Iterable[str], name: str) -> None:
    """Raise ``InputError`` if any ``required`` column is missing. ``name`` identifies the table in the message."""
    missing = [column for column in required if column not in df.columns]
    if missing:
        raise InputError(
            f"{name} has no column {', '.join(missing)}; its columns are {', '.join(df.columns)}."
        )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Semi-join the large Parquet table ``df`` with ``keys_df``, which is evaluated several times.

    The first join key is an increasing integer, such as an ID or timestamp, so a batch covers a narrow range plus a
    few outliers. Only those ranges are pushed down to the Parquet scan, which skips the historical data between them.
    """
    predicates = [
        f"`{join_keys[0]}` BETWEEN {lower} AND {upper}"
        for lower, upper in compute_covering_ranges(keys_df, join_keys[0])
    ]
    return df.filter(" OR ".join(predicates) or "false").join(
        keys_df, list(join_keys), "left_semi"
    )


def compute_covering_ranges(
    df: DataFrame, column: str, most: int = MAX_KEY_RANGES
) -> list[tuple[int, int]]:
    """Return up to ``most`` inclusive ranges covering all values of an integer column, split at the widest gaps."""
    values_df = df.select(column).dropna()
    bound_exprs = (F.min(column), F.max(column))
    min_value, max_value = values_df.agg(*bound_exprs).first()
    if min_value is None:
        return []
    bucket = F.call_function(
        "div", F.col(column), F.lit((max_value - min_value) // _RANGE_BUCKETS + 1)
    )
    bucket_bounds = sorted(values_df.groupBy(bucket).agg(*bound_exprs).collect())
    gaps = [
        (prev_max, next_min)
        for (_, _, prev_max), (_, next_min, _) in pairwise(bucket_bounds)
    ]
    widest_gaps = sorted(
        heapq.nlargest(most - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    return list(batched([min_value, *chain.from_iterable(widest_gaps), max_value], 2))


def replace_table(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write ``df`` to ``folder`` as Parquet, replacing any existing output, and return the written table.

    Existing output is untouched until the new rows are fully staged in the shared directory. If the copy from
    staging fails, they remain there under ``staged-*``, even after the scratch tables are cleared.
    """
    spark = df.sparkSession
    check_safe_to_overwrite(spark, folder)
    if filesystem.is_missing_or_empty(spark, folder):
        overwrite_table(df, folder, partition_by, rows_per_file)
    else:
        check_inputs_outside_output(
            spark,
            {unquote(file).rpartition("/")[0] for file in df.inputFiles()},
            folder,
        )
        staging_path = f"{get_shared_folder(spark)}/staged-{uuid.uuid4().hex}"
        df.write.parquet(staging_path)
        overwrite_table(
            spark.read.schema(df.schema).parquet(staging_path),
            folder,
            partition_by,
            rows_per_file,
        )
        filesystem.remove_tree(spark, staging_path)
    return spark.read.schema(df.schema).parquet(folder)


def overwrite_table(
    df: DataFrame, folder: str, partition_by: Sequence[str], rows_per_file: int
) -> None:
    """Overwrite ``folder`` without staging and mark it as output. Use only for data recoverable from elsewhere."""
    check_safe_to_overwrite(df.sparkSession, folder)
    writer = df.write.mode("overwrite").options(
        **STATIC_OVERWRITE_OPTIONS, maxRecordsPerFile=rows_per_file
    )
    try:
        writer.partitionBy(*partition_by).parquet(folder)
    finally:
        filesystem.touch(df.sparkSession, f"{folder}/{OUTPUT_MARKER}")


def check_safe_to_overwrite(
    spark: SparkSession, folder: str, marker: str = OUTPUT_MARKER
) -> None:
    """Raise ``InputError`` if a non-empty ``folder`` has no output ``marker``, so a typo cannot delete raw files."""
    if not filesystem.glob_paths(
        spark, folder, marker
    ) and not filesystem.is_missing_or_empty(spark, folder):
        raise InputError(
            f"{folder} is neither empty nor the output of an earlier run, so it is not replaced."
        )


def check_inputs_outside_output(
    spark: SparkSession, input_paths: Iterable[str], output_path: str
) -> None:
    """Raise ``InputError`` if ``output_path`` contains any of the ``input_paths``."""
    for path in input_paths:
        if filesystem.is_within_folder(spark, path, output_path):
            raise InputError(
                f"{output_path} contains the input {path}, so it is not replaced."
            )


def require_folder(spark: SparkSession, folder: str) -> None:
    """Raise ``InputError`` if ``folder`` does not exist."""
    with reading(folder):
        if not filesystem.exists(spark, folder):
            raise InputError(f"Cannot read {folder}: there is no such folder.")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a stored table it is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@contextmanager
def reading(path: str) -> Iterator[None]:
    """Re-raise a failure to open ``path`` as a concise ``InputError`` that includes the path."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        cause = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        raise InputError(f"Cannot read {path}: {cause.splitlines()[0]}") from error
