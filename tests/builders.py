"""Builders for small test inputs. All tweets, accounts and files are synthetic."""

import csv
import gzip
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from moodtide.sources import schemas

START = datetime(2022, 3, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ltz": pa.timestamp("us", tz="UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def tweet(
    tweet_id: int, text: str | None = "plain note", hour: float = 0, **fields
) -> dict:
    """Build a tweet row, English by default, fetched ``hour`` hours after ``START``."""
    defaults = {"lang": "en", "created_at": "2022-03-01 00:00:00", "hashtags": "[]"}
    return {
        "tweet_id": tweet_id,
        "text": text,
        "collected_at": START + timedelta(hours=hour),
        **defaults,
        **fields,
    }


def serialize_hashtags(*tags: str) -> str:
    """Serialize hashtags in the format used by export files."""
    return str(
        [
            {"text": tag, "indices": [index, index + len(tag)]}
            for index, tag in enumerate(tags)
        ]
    )


def record(
    tweet_id: object, text: str = "plain note", width: int = 18, **fields: str
) -> list[str]:
    """Build the positional fields of one CSV record."""
    values = {
        "tweet_id": str(tweet_id),
        "text": text,
        "lang": "en",
        "created_at": "2022-03-01 10:00:00",
        **fields,
    }
    positions = schemas.FIELD_POSITIONS | schemas.ACTIVITY_POSITIONS
    values_by_position = {positions[name]: value for name, value in values.items()}
    return [values_by_position.get(position, "") for position in range(width)]


def csv_bytes(records: Iterable[Sequence[str]], line_terminator: str = "\n") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue().encode()


def build_export_file(*records: Sequence[str]) -> bytes:
    return gzip.compress(csv_bytes(records))


def write_files(folder: Path, files: Mapping[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def build_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of input table ``name``. Columns missing from a row are null."""
    columns = [column.split() for column in schemas.SCHEMAS_BY_TABLE[name].split(", ")]
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns]),
    )


def build_dataframe(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(name, rows))


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write every input table to ``data_dir`` and return its path. Tables not in ``tables`` are written empty."""
    for name in schemas.SCHEMAS_BY_TABLE:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def evaluate(
    spark: SparkSession, expression: Column, values: Iterable[str | None]
) -> dict:
    """Evaluate ``expression`` over a string column named ``value`` and map each of ``values`` to its result."""
    input_df = spark.createDataFrame(
        pa.table({"value": pa.array(list(values), pa.string())})
    ).repartition(2)
    results = input_df.select("value", expression.alias("result")).toArrow()
    return dict(zip(results["value"].to_pylist(), results["result"].to_pylist()))
