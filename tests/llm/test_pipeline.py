"""Tests for the corpus pipeline on synthetic documents, with cases targeting each filter stage."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from moodtide.workspace import materialize
from tests.llm.corpora import (
    assert_retained_documents,
    assert_rows,
    build_documents,
    generate_text,
    table,
)

QUESTION = generate_text("question", 12)
LONG = generate_text("long", 100_000)
CLEAN_DOCS = [(n, generate_text(n, 80)) for n in range(200)] + [
    (300, None),
    (None, "no id"),
    (301, "twice"),
    (302, LONG),
]
DROPPED_DOCS_BY_STAGE = {
    "toxicity": [
        (
            n,
            f"{generate_text(n, 40)} grumblewort snarkfaced {generate_text(f'end {n}', 40)}",
        )
        for n in range(200, 230)
    ],
    "exact_dedup": [
        (310, generate_text(1, 80).replace(" ", "\n")),
        (311, ""),
        (301, "twice"),
    ],
    "near_dedup": [(320, f"{generate_text(2, 80)} indeed"), (321, f"Well, {LONG}")],
    "decontamination": [(330, f"{generate_text(330, 50)} {QUESTION}")],
}
DOCS = CLEAN_DOCS + [doc for docs in DROPPED_DOCS_BY_STAGE.values() for doc in docs]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": build_documents(spark, DOCS),
        "labels": table(
            spark,
            [(n, int(n >= 200)) for n in range(225)],
            doc_id=pa.int64(),
            toxic=pa.int32(),
        ),
        "benchmark": table(
            spark, [(1, QUESTION)], item_id=pa.int64(), text=pa.string()
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_filter_stage_drops_only_expected_documents(spark, folder):
    docs_df = build_documents(spark, DOCS)
    remaining = Counter(DOCS)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder), name)
        remaining = remaining - Counter(DROPPED_DOCS_BY_STAGE[name])
        assert_retained_documents(docs_df, remaining.elements())


def test_pipeline_packs_exactly_the_clean_documents(spark, folder):
    pieces_df = corpus_pipeline.run(spark, folder)
    assert_rows(
        pieces_df.filter("start = 0").select("doc_id"),
        [(doc_id,) for doc_id, _ in CLEAN_DOCS],
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, folder, name):
    assert_rows(
        dict(corpus_pipeline.STAGES)[name](spark, build_documents(spark, []), folder),
        [],
    )
