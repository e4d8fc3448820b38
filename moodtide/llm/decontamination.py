"""Benchmark decontamination of training documents, using only built-in DataFrame functions.

The hashes of all benchmark windows (word n-grams) are broadcast, so the corpus is scanned without a shuffle. The
prefix at each position determines the candidate window lengths, and those windows are looked up in the hash set.
Only the hits are shuffled, to be verified word for word against the benchmark.
"""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.llm.rows import (
    keyed_texts,
    text_or_empty,
    to_keyed_structs,
    drop_rows_by_key,
)
from moodtide.llm.words import SEPARATORS, WORD, word_count, word_positions
from moodtide.workspace import materialize, temporary_tables

WINDOW_WORDS = 10

# Larger hash sets are broadcast in shards of this size, with one corpus scan per shard.
MAX_BROADCAST_HASHES = 20_000_000

# Window lengths are indexed by a prefix hash. The slot count must be a power of two and bounds that broadcast's size.
PREFIX_WORDS = 3
PREFIX_SLOTS = 2**19


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_hashes: int = MAX_BROADCAST_HASHES,
    fingerprint: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` for each document.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window_words`` consecutive words of an item, or the whole
    item if it is shorter. ``n_hit`` counts the words covered by a matching window; ``spans`` are their contiguous
    ranges, zero-based and end-exclusive. ``item_ids`` lists the ids of the matched items as sorted strings.

    Null and empty texts have no words in either input. An item with a null id still matches but is not listed, and a
    duplicate item is listed once. Each row of ``docs`` yields one output row, including duplicates and null ids.
    """
    contaminated_df = _find_contaminated_rows(
        docs, benchmark, window_words, max_broadcast_hashes, fingerprint
    )
    word_counts_df = keyed_texts(docs).select(
        "row", word_count("text").alias("n_words")
    )
    return word_counts_df.join(contaminated_df, "row", "left").select(
        F.col("row.id").alias("doc_id"),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags as contaminated, preserving all columns."""
    return drop_rows_by_key(
        docs, _find_contaminated_rows(docs, benchmark, window_words)
    )


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, preserving all rows and other columns."""
    contaminated_df = _find_contaminated_rows(docs, benchmark, window_words)
    joined_df = to_keyed_structs(docs).join(contaminated_df, "row", "left")
    text = F.col("whole.text")
    is_contaminated = F.col("spans").isNotNull()
    tokens = F.when(
        is_contaminated, F.regexp_extract_all(text, F.lit(f"{WORD}[{SEPARATORS}]*"), 0)
    )
    clean_segments = F.zip_with(
        F.array_prepend("spans.end", 0),
        F.array_append("spans.start", F.size("pieces")),
        lambda start, end: F.array_join(F.slice("pieces", start + 1, end - start), ""),
    )
    clean_text = F.concat_ws(
        "", F.regexp_extract(text, f"^[{SEPARATORS}]*", 0), clean_segments
    )
    updated_row = F.col("whole").withField(
        "text", F.when(is_contaminated, clean_text).otherwise(text)
    )
    return joined_df.withColumn("pieces", tokens).select(F.inline(F.array(updated_row)))


def _find_contaminated_rows(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    max_broadcast_hashes: int = MAX_BROADCAST_HASHES,
    fingerprint: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Return a materialized table of contaminated ``row`` keys with ``n_hit``, ``spans`` and ``item_ids``."""
    window_hash = fingerprint(F.col("window"))
    with temporary_tables(docs.sparkSession) as store:
        index_df = store(
            _build_benchmark_index(benchmark, window_words).withColumn(
                "hash", window_hash
            ),
            "benchmark-windows",
        )
        num_windows, window_lengths = index_df.agg(
            F.count("*"), F.collect_set(F.size("window"))
        ).first()
        candidates_df = _find_candidate_windows(
            docs, index_df, window_lengths or [window_words]
        ).withColumn("hash", window_hash)

        num_shards = max(math.ceil(num_windows / max_broadcast_hashes), 1)
        hit_dfs = []
        for shard in range(num_shards):
            hashes_df = F.broadcast(
                index_df.select("hash").filter(
                    F.pmod("hash", F.lit(num_shards)) == shard
                )
            )
            hit_dfs.append(
                store(candidates_df.join(hashes_df, "hash", "left_semi"), "hits")
            )
        verified_df = reduce(DataFrame.union, hit_dfs).join(
            index_df, ["hash", "window"]
        )
        return materialize(_summarize_hits(verified_df), "leaks")


def _build_benchmark_index(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Build an inverted index from each distinct ``window`` to the ``item_ids`` that contain it."""
    items_df = benchmark.select(
        F.col("item_id").cast("string").alias("row"), text_or_empty().alias("text")
    )
    windows_df = word_positions(items_df, 0, window_words - 1).withColumn(
        "window", _window(F.lit(window_words))
    )
    complete_windows_df = windows_df.filter(
        (F.size("window") == window_words) | (F.col("position") == 0)
    )
    return complete_windows_df.groupBy("window").agg(
        F.collect_set("row").alias("item_ids")
    )


def _find_candidate_windows(
    docs: DataFrame, index_df: DataFrame, window_lengths: list[int]
) -> DataFrame:
    """Return ``row``, ``position`` and ``window`` for windows whose prefix hash and length occur in ``index_df``."""

    def hash_prefix(words_col: str, start: Column) -> Column:
        prefix = [
            F.get(words_col, start + offset)
            for offset in range(min(PREFIX_WORDS, *window_lengths))
        ]
        return F.xxhash64(*prefix).bitwiseAND(PREFIX_SLOTS - 1).alias("opening")

    prefixes_df = index_df.groupBy(hash_prefix("window", F.lit(0))).agg(
        F.collect_set(F.size("window")).alias("lengths")
    )
    positions_df = word_positions(keyed_texts(docs), 0, max(window_lengths) - 1).select(
        "*", hash_prefix("around", F.col("index"))
    )
    candidates_df = positions_df.join(F.broadcast(prefixes_df), "opening").withColumn(
        "length", F.explode("lengths")
    )
    in_bounds_df = candidates_df.filter(
        F.col("index") + F.col("length") <= F.size("around")
    )
    return in_bounds_df.select(
        "row", "position", _window(F.col("length")).alias("window")
    )


def _window(length: Column) -> Column:
    return F.slice("around", F.col("index") + 1, length)


def _summarize_hits(hits_df: DataFrame) -> DataFrame:
    """Aggregate hits per row, merging consecutive matched word positions into end-exclusive spans."""
    covered_positions = F.sequence("position", F.col("position") + F.size("window") - 1)
    row_hits_df = hits_df.groupBy("row").agg(
        _collect_array_union(covered_positions).alias("hit"),
        _collect_array_union(F.col("item_ids")).alias("item_ids"),
    )
    next_positions = F.transform("hit", lambda position: position + 1)
    spans = F.zip_with(
        F.array_except("hit", next_positions),
        F.array_except(next_positions, "hit"),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return row_hits_df.select(
        "row",
        F.size("hit").cast("bigint").alias("n_hit"),
        spans.alias("spans"),
        "item_ids",
    )


def _collect_array_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))
