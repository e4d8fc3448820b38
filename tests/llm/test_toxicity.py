"""Tests for maximal segment search against brute force, and the toxicity model on held-out rows. Insults are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodtide.llm import queries
from moodtide.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    maximal_segments,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import (
    assert_retained_documents,
    assert_rows,
    build_documents,
    generate_text,
    stored_rows,
    table,
)

TOXIC_TEXT = "grumblewort snarkfaced grumbleweed"


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (
            n,
            f"{generate_text(n, 30)} {TOXIC_TEXT if n % 8 == 0 else ''} {generate_text(f'end {n}', 30)}",
        )
        for n in range(320)
    ]
    near_duplicates = [
        (n, f"{generate_text('copied', 200)} bystanders {TOXIC_TEXT} {n}")
        for n in range(400, 800, 8)
    ]
    label_rows = [(n, int(n % 8 == 0)) for n in range(800)] + [
        (None, 1),
        (1, None),
        (8, 0),
        (900, 0),
    ]
    return train_toxicity_model(
        build_documents(spark, [*docs, *near_duplicates, (900, None), (None, "x")]),
        labels(spark, label_rows),
    )


def find_max_scoring_segments(scores, lo, hi):
    """Find the shortest segment with the maximum positive sum, then recurse to its left and right."""
    candidates = [
        (sum(scores[start:end]), start - end, start, end)
        for end in range(hi + 1)
        for start in range(lo, end)
    ]
    total, _, start, end = max(candidates, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *find_max_scoring_segments(scores, lo, start),
        (start, end, total),
        *find_max_scoring_segments(scores, end, hi),
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=30))
def test_linear_scan_finds_all_maximal_segments(scores):
    assert maximal_segments(np.array(scores)) == find_max_scoring_segments(
        scores, 0, len(scores)
    )


def test_accuracy_on_held_out_documents(spark, data_dir):
    true_labels = dict(stored_rows(data_dir, "labels", "doc_id", "toxic"))
    scored_df = queries.toxicity_scores(spark, data_dir)
    rows = scored_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label, min_recall in [(1, 0.75), (0, 0.97)]:
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) / len(predictions) >= min_recall


def test_finds_all_toxic_passages_in_long_document(spark, model):
    text = f"{generate_text('a', 100_000)} {TOXIC_TEXT} {generate_text('b', 100_000)} {TOXIC_TEXT}"
    [row] = score_toxicity(build_documents(spark, [(1, text)]), model).collect()
    assert row.predicted == 1
    assert [passage[:2] for passage in row.passages] == [
        (100_000, 100_003),
        (200_003, 200_006),
    ]


def test_drop_toxic_retains_clean_and_edge_case_rows(spark, model):
    clean_docs = [
        (1, None),
        (2, ""),
        (None, generate_text("c", 20)),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text("d", 100_000)),
    ]
    assert_retained_documents(
        drop_toxic(
            build_documents(
                spark, [*clean_docs, (5, TOXIC_TEXT), (None, TOXIC_TEXT.upper())]
            ),
            model,
        ),
        clean_docs,
    )


def test_flags_unseen_insult_variants_but_not_neutral_words_from_duplicates(
    spark, model
):
    docs_df = build_documents(
        spark,
        [(1, "grumbleworts and snarkfaces"), (2, "bystanders bystanders bystanders")],
    )
    assert_rows(
        score_toxicity(docs_df, model).select("doc_id", "predicted"), [(1, 1), (2, 0)]
    )


def test_model_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    docs_df = build_documents(
        spark, [(1, TOXIC_TEXT), (2, generate_text("e", 50)), (3, None)]
    )
    assert_rows(
        score_toxicity(docs_df, ToxicityModel.load(spark, str(tmp_path))),
        score_toxicity(docs_df, model).collect(),
    )


def test_training_sample_respects_max_examples(spark):
    docs_df = build_documents(spark, [(n, f"word{n}") for n in range(200)])
    labels_df = labels(spark, [(n, 0) for n in range(200)])
    features_per_example = 3
    assert (
        0
        < train_toxicity_model(docs_df, labels_df, max_examples=20).counts.table.sum()
        <= 20 * features_per_example
    )


def test_handles_empty_inputs(spark):
    untrained_model = train_toxicity_model(
        build_documents(spark, []), labels(spark, [])
    )
    assert_rows(
        score_toxicity(
            build_documents(spark, [(1, TOXIC_TEXT)]), untrained_model
        ).select("predicted"),
        [(0,)],
    )
    assert_rows(score_toxicity(build_documents(spark, []), untrained_model), [])
