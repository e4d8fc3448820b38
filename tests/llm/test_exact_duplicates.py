"""Tests for exact deduplication based on content-defined chunking."""

import pytest
from pyspark.sql import functions as F

from moodtide.llm import queries, queries_sql
from moodtide.llm.exact_duplicates import (
    content_chunks,
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    assert_retained_documents,
    assert_rows,
    build_documents,
    generate_text,
)

LONG_TEXT = generate_text("long", 150_000)

# Input doc_id and text, followed by the expected keep_id, group_size and kept flag.
CASES = [
    (7, "a b\tc", 3, 3, False),
    (3, "a \r\n b\x0b\x0cc", 3, 3, True),
    (None, "a b c", 3, 3, False),
    (4, " a b c", 4, 1, True),
    (5, "a\xa0b c", 5, 1, True),
    (6, "c b a", 6, 1, True),
    (8, None, 8, 2, True),
    (9, "", 8, 2, False),
    (10, " ", 10, 1, True),
    (11, "twice", 11, 2, True),
    (11, "twice", 11, 2, False),
    (11, "same id", 11, 1, True),
    (None, "no id", None, 1, True),
    (12, LONG_TEXT, 12, 2, True),
    (13, LONG_TEXT.replace(" ", "\n"), 12, 2, False),
    (14, LONG_TEXT + ".", 14, 1, True),
]
DOCS = [case[:2] for case in CASES]


def collect_chunks(spark, text):
    return [
        row.chunk
        for row in content_chunks(build_documents(spark, [(1, text)]), 16)
        .orderBy("place")
        .collect()
    ]


def test_exact_duplicates_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, data_dir),
        queries_sql.EXACT_DUPLICATES_SQL,
        data_dir,
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"chunk_words": 4, "fingerprint": lambda chunk: F.length(chunk) % 2}],
    ids=["default", "collisions"],
)
def test_groups_edge_case_rows(spark, options):
    groups_df = exact_duplicate_groups(build_documents(spark, DOCS), **options)
    assert_rows(
        groups_df.select("doc_id", "keep_id", "group_size", "kept"),
        [(case[0], *case[2:]) for case in CASES],
    )


def test_deduplication_retains_one_unchanged_row_per_group(spark):
    assert_retained_documents(
        drop_exact_duplicates(build_documents(spark, DOCS)),
        [case[:2] for case in CASES if case[-1]],
    )


def test_deduplication_retains_one_row_when_duplicates_share_an_id(spark):
    assert (
        drop_exact_duplicates(
            build_documents(spark, [(1, "a b"), (1, "a\nb"), (1, "a  b")])
        ).count()
        == 1
    )


def test_chunking_is_lossless_and_shift_resistant(spark):
    text = generate_text("shifted", 1000)
    original_chunks = collect_chunks(spark, text)
    shifted_chunks = collect_chunks(spark, f"three new words {text}")
    assert " ".join(original_chunks) == text
    assert len(original_chunks) > 30
    assert shifted_chunks[1 - len(original_chunks) :] == original_chunks[1:]


def test_handles_empty_input(spark):
    assert_rows(exact_duplicate_groups(build_documents(spark, [])), [])
