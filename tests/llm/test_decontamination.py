"""Tests for benchmark decontamination against a brute-force comparison of word n-grams."""

from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from moodtide.llm import queries, queries_sql
from moodtide.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    assert_retained_documents,
    assert_rows,
    build_documents,
    generate_text,
    split_words,
    table,
)

QUESTION = generate_text("question", 14)
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, QUESTION),
    (10, QUESTION),
    (3, "Two Words!"),
    (4, None),
    (5, "?!"),
    (None, "Ünnamed"),
]
DOCS = [
    (
        1,
        f"{generate_text(1, 507)}. {QUESTION.replace('b', 'B').replace(' ', ', ')} {generate_text(2, 5)} two-words",
    ),
    (2, " ".join(QUESTION.split()[:9])),
    (3, " ".join(QUESTION.split()[3:13])),
    (4, "two words two words, two"),
    (4, "two words two words, two"),
    (4, "the same id with a clean text"),
    (5, None),
    (6, ""),
    (None, "Ünnamed but not ünnamed"),
    (7, f"{generate_text(3, 200_000)} {QUESTION}"),
]


def benchmark(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def compute_expected_contamination(doc_id, text):
    words = split_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = split_words(item)
        ngram_size = min(len(item), 10)
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
            if ngram_size
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                item_ids.add(item_id)
    runs = [
        [pos for _, pos in run]
        for _, run in groupby(
            enumerate(sorted(matched_positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    spans = [(run[0], run[-1] + 1) for run in runs]
    return (
        doc_id,
        len(words),
        len(matched_positions),
        spans,
        sorted(map(str, item_ids - {None})),
        bool(matched_positions),
    )


def test_contamination_query_matches_sql(spark, data_dir):
    contamination_df = queries.benchmark_contamination(spark, data_dir)
    assert_matches_sql(
        contamination_df, queries_sql.BENCHMARK_CONTAMINATION_SQL, data_dir
    )


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"max_broadcast_hashes": 3},
        {"fingerprint": lambda ngram: F.xxhash64(ngram) % 50},
    ],
    ids=["default", "hash set in parts", "colliding hashes"],
)
def test_edge_case_rows_match_brute_force(spark, options):
    contamination_df = find_contamination(
        build_documents(spark, DOCS), benchmark(spark, BENCHMARK_ITEMS), **options
    )
    assert_rows(
        contamination_df, [compute_expected_contamination(*doc) for doc in DOCS]
    )


def test_drop_contaminated_retains_exactly_the_clean_rows(spark):
    clean_df = drop_contaminated(
        build_documents(spark, DOCS), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert_retained_documents(
        clean_df, [doc for doc in DOCS if not compute_expected_contamination(*doc)[-1]]
    )


def test_cut_contaminated_spans_removes_only_matched_words(spark):
    docs = [
        (1, "- Keep THIS: two, words. And this; Two words"),
        (2, "two words"),
        (3, " Clean  text "),
        (None, None),
    ]
    clean_df = cut_contaminated_spans(
        build_documents(spark, docs), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert_retained_documents(
        clean_df,
        [(1, "- Keep THIS: And this; "), (2, ""), (3, " Clean  text "), (None, None)],
    )


def test_handles_empty_inputs(spark):
    assert_rows(
        find_contamination(
            build_documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ),
        [],
    )
    assert_rows(
        find_contamination(build_documents(spark, [(1, "a b")]), benchmark(spark, [])),
        [(1, 2, 0, [], [], False)],
    )


@pytest.mark.parametrize("shortest", [1, 2, 4])
def test_matches_items_of_every_length_with_shared_prefix(spark, shortest):
    prefixes = [
        (length, " ".join(f"w{i}" for i in range(length))) for length in range(12)
    ]
    contamination_df = find_contamination(
        build_documents(spark, prefixes), benchmark(spark, prefixes[shortest:11])
    )
    expected = [
        (n, sorted(str(item_id) for item_id in range(shortest, min(n, 10) + 1)))
        for n, _ in prefixes
    ]
    assert_rows(contamination_df.select("doc_id", "item_ids"), expected)
