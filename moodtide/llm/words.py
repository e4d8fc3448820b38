"""Word tokenization, as column expressions and as array operations inside tasks.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased, so results do not depend on
the locale or Unicode version.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    mix64,
    counts_to_offsets,
    raw_bytes,
    expand_run_lengths,
)

_SEPARATOR_CHARS = "".join(char for char in map(chr, range(128)) if not char.isalnum())

# Listed individually so Java's regex engine uses a single bitmap lookup. Four ranges are several times slower.
SEPARATORS = "".join(rf"\x{ord(char):02X}" for char in _SEPARATOR_CHARS)
WORD = f"[^{SEPARATORS}]+"

_BLOCK_WORDS = 512
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def words(text: Column | str) -> Column:
    """Split a text into lowercased words."""
    spaces = " " * len(_SEPARATOR_CHARS)
    normalized = F.translate(
        text, string.ascii_uppercase + _SEPARATOR_CHARS, string.ascii_lowercase + spaces
    )
    return F.array_remove(F.split(normalized, " "), "")


def word_count(text: Column | str) -> Column:
    """Count the words in a text."""
    return F.regexp_count(text, F.lit(WORD)).cast("bigint")


def word_positions(texts: DataFrame, before: int, after: int) -> DataFrame:
    """Explode each ``row`` and ``text`` into one row per word, with its zero-based ``position`` and context window.

    The word is at ``index`` in the ``around`` array, which covers at least ``before`` preceding and ``after`` following
    words, clipped to the text boundaries. Each block of words shares one array, which bounds row size for long texts.
    """

    def build_block(start: Column) -> Column:
        left_overlap = F.least(start, F.lit(before))
        return F.struct(
            (start - left_overlap).alias("skipped"),
            left_overlap.alias("lead"),
            F.least(F.size("words") - start, F.lit(_BLOCK_WORDS)).alias("own"),
            F.slice(
                "words", start - left_overlap + 1, left_overlap + _BLOCK_WORDS + after
            ).alias("around"),
        )

    blocks = F.transform(
        F.sequence(F.lit(0), F.size("words"), F.lit(_BLOCK_WORDS)), build_block
    )
    blocks = (
        texts.select("row", words("text").alias("words"))
        .select("row", F.inline(blocks))
        .filter(F.col("own") > 0)
    )
    indexed = blocks.withColumn(
        "index", F.explode(F.sequence("lead", F.col("lead") + F.col("own") - 1))
    )
    return indexed.select(
        "row", (F.col("skipped") + F.col("index")).alias("position"), "index", "around"
    )


class HashedWords(NamedTuple):
    """Flattened word hashes for a batch of texts. Text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    hashes: np.ndarray
    heads: np.ndarray

    def stems(self, length: int) -> np.ndarray:
        """Return the first ``length`` bytes (at most eight) of each word as an integer."""
        return self.heads & _BYTE_PREFIX_MASKS[length]


def hash_words(texts: pa.Array) -> HashedWords:
    """Compute a 64-bit hash of each whole word without allocating per-word strings."""
    data, offsets = raw_bytes(texts)
    normalized = np.insert(
        np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
        offsets,
        0,
    )
    boundaries = np.flatnonzero(np.diff(normalized != 0)) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    chunk_counts = (lengths + 7) >> 3
    word_idx, chunk_idx = expand_run_lengths(chunk_counts)
    chunks = (
        sliding_uint64_view(normalized)[starts[word_idx] + 8 * chunk_idx]
        & _BYTE_PREFIX_MASKS[np.minimum(lengths[word_idx] - 8 * chunk_idx, 8)]
    )
    chunk_offsets = counts_to_offsets(chunk_counts)
    cumsum = np.concatenate(
        (
            np.zeros(1, np.uint64),
            np.cumsum(mix64(chunks + chunk_idx.view(np.uint64) * GOLDEN_RATIO_64)),
        )
    )
    word_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    return HashedWords(
        word_offsets, np.diff(cumsum[chunk_offsets]), chunks[chunk_offsets[:-1]]
    )
