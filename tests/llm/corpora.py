"""Builders and assertion helpers for small, synthetic test corpora."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_COLUMNS = "row whole group copies kept count spans score scan words window hash start end bytes node part ids".split()


def table(spark, rows, **column_types):
    """Build a DataFrame from ``rows`` with three partitions."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def with_clashing_columns(df):
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def build_documents(spark, rows):
    """Build a DataFrame from (doc_id, text) pairs, with extra columns to expose name collisions."""
    return with_clashing_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string())
    )


def build_pages(spark, rows):
    return with_clashing_columns(
        table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
    )


def stored_rows(data_dir, table_name, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def generate_text(seed, count):
    """Generate ``count`` nonsense words from a vocabulary of about a thousand."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha ké li mo nü".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(count))


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def assert_rows(df, expected):
    """Assert that ``df`` has exactly the ``expected`` rows, counting duplicates and ignoring order."""
    assert Counter(map(_to_hashable, df.collect())) == Counter(
        map(_to_hashable, expected)
    )


def assert_retained_documents(filtered_df, expected):
    """Assert that a filter retained exactly the ``expected`` (doc_id, text) pairs, with the extra columns unchanged."""
    assert filtered_df.columns == ["doc_id", "text", *CLASHING_COLUMNS]
    assert_rows(filtered_df, [(*row, *CLASHING_COLUMNS) for row in expected])


def _to_hashable(value):
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )
