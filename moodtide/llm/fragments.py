"""Split a corpus into fragments so that identical byte windows are always assigned to the same shard.

A window's anchor is its minimizer: the smallest hash among its fixed-length substrings (Roberts et al., 2004).
Identical windows share an anchor, and adjacent windows usually do too, so each run of them is shuffled as one fragment.
If an anchor occurs only once in the corpus, its windows are unique and their bytes are not sent to any shard.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    sliding_uint64_view,
    mix64,
    counts_to_offsets,
    raw_bytes,
    slice_batches,
    expand_run_lengths,
)
from moodtide.llm.rows import ROW_KEY_TYPE
from moodtide.workspace import Store, release_shuffles, temporary_tables

_BLOCK_WINDOWS = 128 * 1024
_FRAGMENT = f"row {ROW_KEY_TYPE}, start bigint, end bigint, bytes binary, anchor bigint, recurring boolean"


class AnchorSettings(NamedTuple):
    """The window length and the anchor substring length, in bytes. ``anchor_bytes`` must be at least 8."""

    window_bytes: int
    anchor_bytes: int


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. ``recurring`` flags runs where it occurs more than once."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    recurring: np.ndarray


def find_candidate_fragments(
    segments: DataFrame, anchoring: AnchorSettings, store: Store
) -> DataFrame:
    """Return a materialized table of fragments covering every window that occurs more than once in ``segments``.

    Segments and fragments both have ``row``, ``start`` (the offset in that row) and ``bytes``. Fragments also have
    ``end``, ``anchor`` and ``recurring`` (whether the anchor repeats within the fragment). Anchors are joined back to
    their segment on a hash of ``row`` and ``start``. A collision on that join key only adds anchors to look for.
    """
    spark = segments.sparkSession
    segments = segments.select(
        "row", "start", "bytes", F.xxhash64("row", "start").alias("piece")
    )
    with temporary_tables(spark) as temp_store:
        occurrences = segments.select("piece", "bytes").mapInArrow(
            partial(_extract_anchors, anchoring), "piece bigint, anchor bigint"
        )
        occurrences = temp_store(occurrences, "anchors")
        repeated = temp_store(
            occurrences.groupBy("anchor").count().filter(F.col("count") > 1),
            "repeated-anchors",
        )
        by_segment = occurrences.join(repeated, "anchor", "left_semi").groupBy("piece")
        candidate_anchors = store(
            by_segment.agg(F.collect_set("anchor").alias("wanted")), "wanted-anchors"
        )
    release_shuffles(spark)
    fragments = store(
        segments.join(candidate_anchors, "piece").mapInArrow(
            partial(_extract_fragments, anchoring), _FRAGMENT
        ),
        "fragments",
    )
    release_shuffles(spark)
    return fragments


def _extract_anchors(
    anchoring: AnchorSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "bytes"):
        for runs in _find_anchor_runs(*raw_bytes(batch["bytes"]), anchoring):
            segment_indices, anchors = (
                np.repeat(field, 1 + runs.recurring)
                for field in (runs.owners, runs.anchors)
            )
            yield pa.record_batch(
                {"piece": batch["piece"].take(segment_indices), "anchor": anchors}
            )


def _extract_fragments(
    anchoring: AnchorSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "bytes"):
        (data, offsets), candidate_anchors = (
            raw_bytes(batch["bytes"]),
            batch["wanted"].flatten(),
        )
        for runs in _find_anchor_runs(data, offsets, anchoring):
            is_candidate = pc.is_in(runs.anchors, candidate_anchors).to_numpy(
                zero_copy_only=False
            )
            segment_indices, starts, lengths, anchors, recurring = (
                field[is_candidate] for field in runs
            )
            run_indices, byte_offsets = expand_run_lengths(lengths)
            starts_in_row = (
                batch["start"].to_numpy()[segment_indices]
                + starts
                - offsets[segment_indices]
            )
            content = to_binary_array(
                data[starts[run_indices] + byte_offsets], counts_to_offsets(lengths)
            )
            columns = [
                batch["row"].take(segment_indices),
                starts_in_row,
                starts_in_row + lengths,
                content,
                anchors,
                recurring,
            ]
            yield pa.record_batch(
                columns, names=["row", "start", "end", "bytes", "anchor", "recurring"]
            )


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, anchoring: AnchorSettings
) -> Iterator[_AnchorRuns]:
    """Yield the anchor runs in each segment, one block at a time so memory use does not grow with text length."""
    overlap = anchoring.window_bytes - 1
    for block_start in range(0, len(data) - overlap, _BLOCK_WINDOWS):
        hashes = _substring_hashes(
            data[block_start : block_start + _BLOCK_WINDOWS + overlap],
            anchoring.anchor_bytes,
        )
        anchors = _sliding_minimum(
            hashes, anchoring.window_bytes - anchoring.anchor_bytes + 1
        )
        is_start = np.concatenate(([True], anchors[1:] != anchors[:-1]))
        boundaries = (
            np.concatenate((offsets, np.maximum(offsets[1:] - overlap, offsets[:-1])))
            - block_start
        )
        is_start[boundaries[(boundaries >= 0) & (boundaries < len(anchors))]] = True
        starts = np.flatnonzero(is_start)

        anchor_repeats = ~is_start[1:] & (hashes[: len(anchors) - 1] == anchors[:-1])
        recurring = np.zeros(len(starts), bool)
        recurring[
            np.searchsorted(starts, np.flatnonzero(anchor_repeats), "right") - 1
        ] = True

        segment_indices = np.searchsorted(offsets, block_start + starts, "right") - 1
        runs = (
            segment_indices,
            block_start + starts,
            np.diff(starts, append=len(anchors)) + overlap,
            anchors[starts],
            recurring,
        )
        within_segment = block_start + starts + overlap < offsets[segment_indices + 1]
        yield _AnchorRuns(*(field[within_segment] for field in runs))


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    words64 = sliding_uint64_view(data).copy()
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes *= GOLDEN_RATIO_64
        hashes += words64[offset : offset + len(hashes)]
    return mix64(hashes).view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
