"""Remove long substrings that occur earlier in the corpus, using sharded suffix arrays.

Fragments that may contain a repeated window are sharded by anchor, so each shard sees all occurrences of its windows
and the result is exact for the whole corpus. Two kinds of skew are handled first. Identical fragments are
deduplicated, so only the earliest reaches the shard. Fragments with a hot anchor (one shared by many distinct
fragments, e.g. around a very common line) are split again into single windows, each serving as its own anchor.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.errors import InputError
from moodtide.functions.columns import sum_or_zero
from moodtide.llm.arrays import (
    to_binary_array,
    group_structs_by_row,
    counts_to_offsets,
    raw_bytes,
    slice_batches,
    expand_run_lengths,
)
from moodtide.llm.fragments import AnchorSettings, find_candidate_fragments
from moodtide.llm.induced_sorting import permuted_lcp_array, suffix_array
from moodtide.llm.rows import ROW_KEY_TYPE, keyed_texts
from moodtide.workspace import Store, materialize, release_shuffles, temporary_tables

MATCH_BYTES = 100
SHARD_BYTES = 128 * 1024

_POSITION_COLUMNS = ["row", "start", "end"]
_CONTENT_COLUMNS = ["anchor", "recurring", "bytes"]
_SPANS_SCHEMA = f"row {ROW_KEY_TYPE}, start bigint, end bigint"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, n_removed bigint, spans array<struct<start:bigint, end:bigint>>, kept binary"


def remove_repeated_spans(
    docs: DataFrame, match_bytes: int = MATCH_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` and the ``kept`` bytes for each document.

    A byte of the UTF-8 text is removed if it is part of a substring of ``match_bytes`` bytes that also starts earlier,
    either in the same document or in one with a smaller id. Substrings are matched against the original input, may
    overlap and never cross document boundaries. Spans are maximal and end-exclusive, and may split a multi-byte
    character. ``shard_bytes`` is the target size of each suffix array and does not affect the result.

    Nothing is removed from null, empty or short texts. Null ids sort last. Each input row yields one output row;
    duplicate rows count as the same document, so they get the same result and are not matched against each other.
    """
    if match_bytes < 8:
        raise InputError("Repeated strings must be at least 8 bytes long.")
    texts = keyed_texts(docs).select("row", F.col("text").cast("binary").alias("bytes"))
    with temporary_tables(docs.sparkSession) as store:
        repeats = _find_repeated_spans(
            texts.withColumn("start", F.lit(0)), match_bytes, shard_bytes, store
        )
        repeats = repeats.groupBy("row").agg(
            F.collect_set(F.struct("start", "end")).alias("repeats")
        )
        repeats = materialize(repeats, "repeats")
    release_shuffles(docs.sparkSession)
    with_repeats = texts.join(repeats, "row", "left").select(
        F.col("row.id").alias("doc_id"), "bytes", "repeats"
    )
    return with_repeats.mapInArrow(_remove_spans, _RESULT_SCHEMA)


def _find_repeated_spans(
    texts: DataFrame, match_bytes: int, shard_bytes: int, store: Store
) -> DataFrame:
    """Return ``row``, ``start`` and ``end`` of possibly overlapping spans that cover exactly the bytes to remove."""
    size = sum_or_zero(F.col("end") - F.col("start")).alias("size")
    originals, duplicates = _deduplicate_fragments(
        texts, AnchorSettings(match_bytes, max(2 * match_bytes // 5, 8)), store
    )
    hot_anchors = store(
        originals.groupBy("anchor").agg(size).filter(F.col("size") > shard_bytes),
        "crowded-anchors",
    )
    if not hot_anchors.isEmpty():
        hot_fragments = store(
            originals.join(hot_anchors, "anchor", "left_semi"), "crowded-fragments"
        )
        windows, duplicate_windows = _deduplicate_fragments(
            hot_fragments, AnchorSettings(match_bytes, match_bytes), store
        )
        originals = originals.join(hot_anchors, "anchor", "left_anti").union(windows)
        duplicates = duplicates.union(duplicate_windows)

    shard_count = originals.agg(size).first()[0] // shard_bytes + 1
    sharded = originals.withColumn(
        "shard", F.pmod(F.xxhash64("anchor"), F.lit(shard_count))
    )
    ranked = sharded.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("shard").orderBy("row"))
    )
    return (
        ranked.groupBy("shard")
        .applyInArrow(
            lambda shard: _find_repeats_in_shard(shard, match_bytes), _SPANS_SCHEMA
        )
        .union(duplicates)
    )


def _deduplicate_fragments(
    segments: DataFrame, anchor_settings: AnchorSettings, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct candidate fragment, and the positions of its duplicates."""
    fragments = find_candidate_fragments(segments, anchor_settings, store)
    earliest = fragments.groupBy(*_CONTENT_COLUMNS).agg(
        F.min(F.struct(*_POSITION_COLUMNS)).alias("place")
    )
    originals = store(
        earliest.select(*_CONTENT_COLUMNS, "place.*"), "original-fragments"
    )
    release_shuffles(segments.sparkSession)
    return originals, fragments.select(*_POSITION_COLUMNS).join(
        originals, _POSITION_COLUMNS, "left_anti"
    )


def _find_repeats_in_shard(shard: pa.Table, match_bytes: int) -> pa.Table:
    """Return the spans of a shard's windows that also occur earlier. Equal windows are adjacent in the suffix array."""
    shard = _drop_singleton_anchors(shard)
    data, offsets = raw_bytes(shard["bytes"].combine_chunks())
    suffixes = suffix_array(data)
    substring_ids = np.empty(len(data), np.int64)
    substring_ids[suffixes] = (
        np.cumsum(permuted_lcp_array(data, suffixes)[suffixes] < match_bytes) - 1
    )

    row_indices, positions = expand_run_lengths(np.diff(offsets) - match_bytes + 1)
    substring_ids = substring_ids[offsets[row_indices] + positions]
    starts = shard["start"].to_numpy()[row_indices] + positions
    corpus_order = (
        shard["rank"].to_numpy().astype(np.int64)[row_indices] << 32
    ) + starts
    earliest = np.full(len(data), np.iinfo(np.int64).max)
    np.minimum.at(earliest, substring_ids, corpus_order)

    is_repeat = corpus_order > earliest[substring_ids]
    row_indices, starts, ends = _merge_spans(
        row_indices[is_repeat], starts[is_repeat], starts[is_repeat] + match_bytes
    )
    return pa.table(
        {"row": shard["row"].take(row_indices), "start": starts, "end": ends}
    )


def _drop_singleton_anchors(shard: pa.Table) -> pa.Table:
    """Drop fragments whose anchor occurs only once after deduplication, since they cannot match anything."""
    _, anchor_indices, counts = np.unique(
        shard["anchor"].to_numpy(), return_inverse=True, return_counts=True
    )
    return shard.filter((counts[anchor_indices] > 1) | shard["recurring"].to_numpy())


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in slice_batches(batches, "bytes"):
        (data, offsets), repeats = raw_bytes(docs["bytes"]), docs["repeats"]
        bounds = (field.to_numpy() for field in repeats.flatten().flatten())
        row_indices, starts, ends = _merge_spans(
            expand_run_lengths(repeats.value_lengths().fill_null(0).to_numpy())[0],
            *bounds,
        )

        span_offsets = (
            np.column_stack((starts, ends)) + offsets[row_indices, None]
        ).ravel()
        run_lengths = np.diff(span_offsets, prepend=0, append=len(data))
        kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
        sizes = np.diff(offsets)
        removed_sizes = np.bincount(row_indices, ends - starts, len(docs)).astype(
            np.int64
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": sizes,
                "n_removed": removed_sizes,
                "spans": group_structs_by_row(
                    row_indices, len(docs), start=starts, end=ends
                ),
                "kept": to_binary_array(
                    kept_bytes, counts_to_offsets(sizes - removed_sizes)
                ),
            }
        )


def _merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row. The result is sorted by row index and start."""
    starts = np.sort((row_indices << 32) + starts)
    ends = np.sort((row_indices << 32) + ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts = np.append(starts[:1], starts[gaps + 1])
    ends = np.append(ends[gaps], ends[-1:])
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
