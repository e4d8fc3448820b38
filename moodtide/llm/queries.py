"""Named queries that run each corpus operator on a full table in a data directory, hashing long outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.llm.decontamination import find_contamination
from moodtide.llm.exact_duplicates import exact_duplicate_groups
from moodtide.llm.inputs import (
    read_corpus_table,
    train_toxicity_model_from_folder,
    is_held_out,
    load_word_vocabulary,
)
from moodtide.llm.license_templates import FAMILY_NAMES
from moodtide.llm.licenses import scan_licenses
from moodtide.llm.main_text import extract_main_text
from moodtide.llm.near_duplicates import near_duplicate_classes
from moodtide.llm.packing import pack_documents
from moodtide.llm.personal_data import RECOGNIZERS, find_personal_data
from moodtide.llm.repeated_spans import remove_repeated_spans
from moodtide.llm.toxicity import score_toxicity
from moodtide.llm.warc import intact_records, read_archives, write_archives
from moodtide.workspace import new_scratch_path


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, with a digest of the matching item ids."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(F.col("item_ids")).alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate class of each document."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize personal data per document: counts and a digest for conclusive kinds, and spans for all kinds."""
    conclusive_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.conclusive
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[_count(filter_spans(kind)).alias(f"n_{kind}") for kind in conclusive_kinds],
        F.sha2(format_spans(filter_spans(*conclusive_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = intact_records(read_archives(spark, archive_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same whitespace-normalized text."""
    return exact_duplicate_groups(read_corpus_table(spark, data_dir, "documents")).drop(
        "n_chunks"
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the remaining bytes."""
    deduplicated = remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents")
    )
    span_count = _count(F.col("spans")).alias("n_spans")
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", span_count, digest)


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions one of the four main license families, and all its license labels."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match.template < len(FAMILY_NAMES))
    ).select(
        "doc_id",
        "n_words",
        _count(F.col("base")).alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        train_toxicity_model_from_folder(spark, data_dir),
    )
    passage_count = _count(F.col("passages")).alias("n_passages")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", passage_count
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), load_word_vocabulary()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def _count(items: Column) -> Column:
    return F.size(items).cast("bigint")
