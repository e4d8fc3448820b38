"""End-to-end tests that chain the corpus CLI commands. All pages, insults and email addresses are synthetic."""

import pyarrow as pa
import pytest

from moodtide.llm import cli
from tests.llm.corpora import (
    assert_rows,
    build_documents,
    build_pages,
    generate_text,
    table,
)

QUESTION = generate_text("question", 12)
QUOTE = generate_text("quote", 30)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 80) for doc_id in range(200)} | {
    300: f"{generate_text(300, 80)}, {QUOTE}"
}
REJECTED_DOCS = {
    doc_id: f"{generate_text(doc_id, 40)} grumblewort snarkfaced"
    for doc_id in range(200, 230)
} | {
    301: f"{generate_text(301, 80)}. {QUOTE}",
    302: CLEAN_DOCS[1],
    303: f"{CLEAN_DOCS[2]} indeed",
    304: f"{generate_text(304, 50)} {QUESTION}",
    305: "Please write to ana@mail.example, who answers every letter.",
}


def run(*args):
    return cli.main([str(arg) for arg in args])


def test_converts_pages_to_packed_sequences_end_to_end(spark, tmp_path):
    rows = [
        (n, None, f"<nav>Home</nav><article><p>{text}</p></article>")
        for n, text in (CLEAN_DOCS | REJECTED_DOCS).items()
    ]
    build_pages(spark, rows).write.parquet(f"{tmp_path}/pages")
    label_rows = [(doc_id, int(doc_id >= 200)) for doc_id in range(225)]
    table(spark, label_rows, doc_id=pa.int64(), toxic=pa.int32()).write.parquet(
        f"{tmp_path}/labels"
    )
    table(spark, [(1, QUESTION)], item_id=pa.int64(), text=pa.string()).write.parquet(
        f"{tmp_path}/benchmark"
    )

    source = tmp_path / "documents"
    assert run("extract", tmp_path / "pages", source) == 0
    assert (
        run(
            "train-toxicity",
            source,
            tmp_path / "model",
            "--labels",
            tmp_path / "labels",
        )
        == 0
    )
    for command, *options in [
        ("drop-toxic", "--model", tmp_path / "model"),
        ("drop-copies",),
        ("drop-near-copies",),
        ("decontaminate", "--benchmark", tmp_path / "benchmark"),
        ("mask",),
        ("cut-repeats",),
        ("pack", "--sequence-tokens", 500),
    ]:
        assert run(command, source, tmp_path / command, *options) == 0
        source = tmp_path / command

    expected = CLEAN_DOCS | {
        301: f"{generate_text(301, 80)}.",
        305: "Please write to <EMAIL>, who answers every letter.",
    }
    assert_rows(
        spark.read.parquet(f"{tmp_path}/cut-repeats").select("doc_id", "text"),
        expected.items(),
    )
    *full_sequences, last_sequence = (
        spark.read.parquet(str(source)).orderBy("sequence_id").collect()
    )
    assert {len(sequence.input_ids) for sequence in full_sequences} == {500}
    assert {
        piece.doc_id
        for sequence in (*full_sequences, last_sequence)
        for piece in sequence.boundaries
    } == expected.keys()


def test_truncated_archive_loses_only_last_record(spark, tmp_path):
    build_pages(spark, [(n, None, generate_text(n, 50)) for n in range(5)]).coalesce(
        1
    ).write.parquet(f"{tmp_path}/pages")
    assert run("archive", tmp_path / "pages", tmp_path / "archives") == 0
    [archive] = (tmp_path / "archives").glob("*.warc.gz")
    archive.write_bytes(archive.read_bytes()[:-100])
    assert run("salvage", tmp_path / "archives", tmp_path / "saved") == 0
    assert [
        spark.read.parquet(f"{tmp_path}/saved/{name}").count()
        for name in ("records", "gaps")
    ] == [4, 1]
    assert run("extract", tmp_path / "saved/pages", tmp_path / "documents") == 0
    extracted = spark.read.parquet(f"{tmp_path}/documents").collect()
    assert [doc.text == generate_text(doc.doc_id, 50) for doc in extracted] == [
        True
    ] * 4


def test_licenses_command_reports_labels_per_document(spark, tmp_path):
    build_documents(spark, [(1, "Under the MIT License."), (2, None)]).write.parquet(
        f"{tmp_path}/documents"
    )
    assert run("licenses", tmp_path / "documents", tmp_path / "report") == 0
    assert_rows(
        spark.read.parquet(f"{tmp_path}/report").select("doc_id", "labels"),
        [(1, ["mit"]), (2, [])],
    )


def test_invalid_input_exits_with_error_message(spark, tmp_path, capsys):
    assert run("mask", tmp_path / "nowhere", tmp_path / "masked") == 1
    assert "moodtide: Cannot read" in capsys.readouterr().err
    assert run("mask", tmp_path / "documents", tmp_path) == 1
    assert "contains the input" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        run("pack", "documents", "sequences", "--sequence-tokens", 0)
