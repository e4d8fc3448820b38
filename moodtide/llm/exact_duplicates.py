"""Exact deduplication using content-defined chunking and only built-in DataFrame functions.

Chunk boundaries depend on the hash of two adjacent words, so shared passages produce the same chunks at any offset.
Each task shuffles each of its distinct chunks once, to detect fingerprint collisions. Documents are then compared by
their recipe, the ordered list of their chunk identifiers. Equal recipes guarantee equal texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.llm.rows import select_canonical_rows, keep_canonical_rows, keyed_texts
from moodtide.workspace import materialize, release_shuffles, temporary_tables

CHUNK_WORDS = 128

# Matches every run of ASCII whitespace except a single space, which is already normalised.
_UNNORMALISED_WHITESPACE = r"\s(?:\s+|(?<! ))"


def exact_duplicate_groups(
    docs: DataFrame,
    chunk_words: int = CHUNK_WORDS,
    fingerprint: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``n_chunks`` for each document.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. The smallest
    id in each group is kept. ``text_sha256`` hashes the normalised text and is informational only. Chunks average
    ``chunk_words`` words; neither that setting nor the ``fingerprint`` function affects the groups.

    Null and empty texts are treated as equal, and null ids sort last. Every input row produces one output row and
    counts towards ``group_size``. Only one row per group is kept, even if rows are repeated or share an id.
    """
    canonical = _select_canonical_docs(docs, chunk_words, fingerprint)
    return canonical.select(
        F.col("row.id").alias("doc_id"),
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
        "n_chunks",
    )


def drop_exact_duplicates(docs: DataFrame, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """Return the documents kept by ``exact_duplicate_groups``, with all columns and their original text."""
    return keep_canonical_rows(
        docs, _select_canonical_docs(docs, chunk_words, F.xxhash64)
    )


def content_chunks(docs: DataFrame, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """Return each ``chunk`` of each ``row``, indexed by ``place``. Joined by spaces, they form the normalised text."""
    normalised = keyed_texts(docs).withColumn(
        "text", F.regexp_replace("text", _UNNORMALISED_WHITESPACE, " ")
    )
    tokenised = normalised.select(
        "row",
        F.sha2("text", 256).alias("text_sha256"),
        F.split("text", " ").alias("words"),
    )

    def is_boundary(index: Column) -> Column:
        return (
            F.xxhash64(F.get("words", index - 1), F.get("words", index)) % chunk_words
            == 0
        )

    starts = F.filter(
        F.sequence(F.lit(0), F.size("words") - 1),
        lambda index: (index == 0) | is_boundary(index),
    )
    ends = F.array_append(F.array_remove("starts", 0), F.size("words"))
    chunks = F.zip_with(
        "starts",
        ends,
        lambda start, end: F.concat_ws(" ", F.slice("words", start + 1, end - start)),
    )
    return tokenised.withColumn("starts", starts).select(
        "row", "text_sha256", F.posexplode(chunks).alias("place", "chunk")
    )


def _select_canonical_docs(
    docs: DataFrame, chunk_words: int, fingerprint: Callable[[Column], Column]
) -> DataFrame:
    chunks = content_chunks(docs, chunk_words).withColumn(
        "fingerprint", fingerprint(F.col("chunk"))
    )
    with temporary_tables(docs.sparkSession) as store:
        chunk_counts = (
            chunks.select("fingerprint", "chunk")
            .distinct()
            .groupBy("fingerprint")
            .count()
        )
        collisions = store(chunk_counts.filter(F.col("count") > 1), "chunk-collisions")
        release_shuffles(docs.sparkSession)
        return select_canonical_rows(
            materialize(_build_group_keys(chunks, collisions), "recipes")
        )


def _build_group_keys(chunks: DataFrame, collisions: DataFrame) -> DataFrame:
    """Build each row's ``group`` key from its chunk fingerprints, including the chunk text where they collide."""
    colliding_text = F.when(F.col("count").isNotNull(), F.col("chunk")).alias(
        "spelling"
    )
    group_key = F.sort_array(
        F.collect_set(F.struct("place", "fingerprint", colliding_text))
    )
    by_row = chunks.join(collisions, "fingerprint", "left").groupBy(
        "row", "text_sha256"
    )
    keyed_rows = by_row.agg(
        group_key.alias("group"), F.count_if(F.col("place") == 0).alias("copies")
    )
    return keyed_rows.withColumn("n_chunks", F.size("group"))
