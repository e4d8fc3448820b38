"""Corpus preparation CLI. Each command reads one directory and writes another, so commands can be chained."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.errors import InputError
from moodtide.llm.arrays import use_small_batches
from moodtide.llm.decontamination import (
    WINDOW_WORDS,
    cut_contaminated_spans,
    drop_contaminated,
)
from moodtide.llm.exact_duplicates import drop_exact_duplicates
from moodtide.llm.inputs import REQUIRED_COLUMNS, load_word_vocabulary
from moodtide.llm.licenses import scan_licenses
from moodtide.llm.main_text import extract_main_text
from moodtide.llm.near_duplicates import SimilaritySettings, drop_near_duplicates
from moodtide.llm.packing import SEQUENCE_TOKENS, assemble_sequences, pack_documents
from moodtide.llm.personal_data import mask_personal_data
from moodtide.llm.repeated_spans import MATCH_BYTES, remove_repeated_spans
from moodtide.llm.toxicity import (
    MAX_EXAMPLES,
    ToxicityModel,
    drop_toxic,
    train_toxicity_model,
)
from moodtide.llm.warc import (
    archived_pages,
    intact_records,
    quarantined_gaps,
    read_archives,
    write_archives,
)
from moodtide.sources.tables import (
    check_inputs_outside_output,
    check_safe_to_overwrite,
    read_table,
    replace_table,
)
from moodtide.workspace import clear_scratch, materialize


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. On invalid input, print a one-line error and return exit status 1."""
    options = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"moodtide {options.command}").getOrCreate()
    use_small_batches(spark)
    try:
        check_inputs_outside_output(spark, [options.source], options.output)
        options.run(spark, options)
    except InputError as error:
        print(f"moodtide: {error}", file=sys.stderr)
        return 1
    finally:
        clear_scratch(spark)
    return 0


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write pages as WARC archives, with revisit records for duplicates."""
    write_archives(_read(spark, options.source, "pages"), options.output)


def _salvage(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recover intact records and their pages from WARC archives, and quarantine corrupt byte ranges."""
    entries = materialize(read_archives(spark, options.source), "archive-entries")
    records = replace_table(intact_records(entries), f"{options.output}/records")
    replace_table(archived_pages(records), f"{options.output}/pages")
    replace_table(quarantined_gaps(entries), f"{options.output}/gaps")


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract the main text of each page as a document."""
    articles = extract_main_text(_read(spark, options.source, "pages"))
    replace_table(articles.withColumnRenamed("page_id", "doc_id"), options.output)


def _train_toxicity(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train a toxicity model on labelled documents and save it."""
    check_safe_to_overwrite(spark, options.output)
    docs = _read(spark, options.source, "documents")
    labels = _read(spark, options.labels, "labels")
    train_toxicity_model(docs, labels, options.max_examples).save(spark, options.output)


def _apply_step(spark: SparkSession, options: argparse.Namespace) -> None:
    check_safe_to_overwrite(spark, options.output)
    replace_table(
        options.step(_read(spark, options.source, "documents"), options), options.output
    )


def _drop_toxic(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Drop documents that a saved model classifies as toxic."""
    return drop_toxic(docs, ToxicityModel.load(docs.sparkSession, options.model))


def _mask(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Mask personal data (PII) with a placeholder for its type."""
    return mask_personal_data(docs)


def _licenses(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Report the licence names and notices in each document."""
    return scan_licenses(docs)


def _drop_exact_duplicates(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Deduplicate documents that are identical after whitespace normalization."""
    return drop_exact_duplicates(docs)


def _drop_near_duplicates(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Keep one document per cluster of near-duplicates."""
    return drop_near_duplicates(
        docs, SimilaritySettings.at(options.threshold, options.shingle_words)
    )


def _remove_repeated_spans(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Write each id and text with long, previously seen substrings removed. A split character becomes U+FFFD."""
    deduplicated_df = remove_repeated_spans(docs, options.match_bytes)
    return deduplicated_df.select(
        "doc_id",
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
        "n_removed",
    )


def _decontaminate(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Drop documents that overlap a benchmark item, or remove only the matching spans."""
    decontaminate = cut_contaminated_spans if options.spans else drop_contaminated
    return decontaminate(
        docs,
        _read(docs.sparkSession, options.benchmark, "benchmark"),
        options.window_words,
    )


def _pack(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Tokenize documents and pack them into training sequences."""
    segments_df = pack_documents(
        docs, load_word_vocabulary(options.tokenizer_dir), options.sequence_tokens
    )
    return assemble_sequences(segments_df, options.pad_id, options.sequence_tokens)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m moodtide.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, func: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        subparser.add_argument("source")
        subparser.add_argument("output")
        subparser.set_defaults(run=func)
        return subparser

    def add_step(name: str, func: Callable) -> argparse.ArgumentParser:
        subparser = add_command(name, func)
        subparser.set_defaults(run=_apply_step, step=func)
        return subparser

    add_command("archive", _archive)
    add_command("salvage", _salvage)
    add_command("extract", _extract)
    train_parser = add_command("train-toxicity", _train_toxicity)
    train_parser.add_argument(
        "--labels", required=True, help="a table of doc_id and toxic"
    )
    train_parser.add_argument(
        "--max-examples", type=_positive_int, default=MAX_EXAMPLES
    )

    add_step("drop-toxic", _drop_toxic).add_argument(
        "--model", required=True, help="what train-toxicity saved"
    )
    add_step("mask", _mask)
    add_step("licenses", _licenses)
    add_step("drop-copies", _drop_exact_duplicates)
    near_dedup_parser = add_step("drop-near-copies", _drop_near_duplicates)
    near_dedup_parser.add_argument(
        "--threshold",
        type=float,
        default=SimilaritySettings.threshold,
        help="the similarity that links texts",
    )
    near_dedup_parser.add_argument(
        "--shingle-words", type=_positive_int, default=SimilaritySettings.shingle_words
    )
    add_step("cut-repeats", _remove_repeated_spans).add_argument(
        "--match-bytes", type=_positive_int, default=MATCH_BYTES
    )
    decontaminate_parser = add_step("decontaminate", _decontaminate)
    decontaminate_parser.add_argument(
        "--benchmark", required=True, help="a table of item_id and text"
    )
    decontaminate_parser.add_argument(
        "--window-words", type=_positive_int, default=WINDOW_WORDS
    )
    decontaminate_parser.add_argument(
        "--spans", action="store_true", help="keep the documents and cut the passages"
    )
    pack_parser = add_step("pack", _pack)
    pack_parser.add_argument(
        "--tokenizer-dir",
        help="the folder with word_bpe_49k.json; default: TOKENIZER_DIR",
    )
    pack_parser.add_argument(
        "--sequence-tokens", type=_positive_int, default=SEQUENCE_TOKENS
    )
    pack_parser.add_argument("--pad-id", type=int, default=0)
    return parser


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text} is not a whole number above 0")
    return int(text)


def _read(spark: SparkSession, path: str, table_type: str) -> DataFrame:
    return read_table(spark, path, REQUIRED_COLUMNS[table_type])
