"""Arrow and NumPy helpers for vectorized processing inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Intermediate arrays are many times larger than the input text, so process it in slices that fit the CPU cache.
SLICE_BYTES = 512 * 1024
_ROW_BYTES = 256
_BATCH_SIZE_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB instead of 64 MB unless configured. The JVM and Python each hold several copies."""
    if spark.conf.get(_BATCH_SIZE_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_SIZE_CONFIG_KEY, "4m")


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a non-null text column as an Arrow UDF, one slice at a time."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, end in _slice_bounds(texts, SLICE_BYTES):
                yield func(texts[start:end])

    # Marked nondeterministic only to stop the optimizer from duplicating the call in every expression that uses it.
    return F.arrow_udf(map_slices, return_type).asNondeterministic()(text)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``target_bytes`` of data in ``column``."""
    for batch in batches:
        for start, end in _slice_bounds(batch[column], target_bytes):
            yield batch[start:end]


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a non-null string or binary array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the buffer of ``values`` as an Arrow binary array, split at the element ``offsets``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def group_structs_by_row(
    row_indices: np.ndarray, count: int, **fields: np.ndarray
) -> pa.Array:
    """Group ``fields`` into one list of structs for each of ``count`` rows. Input must be sorted by ``row_indices``."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(count + 1)), structs
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets starting at 0."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - counts_to_offsets(counts)[run_indices],
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to uint64 values."""
    mixed = values + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def _slice_bounds(values: pa.Array, target_bytes: int) -> Iterator[tuple[int, int]]:
    _, offsets = raw_bytes(values)
    slice_ids = (offsets[:-1] + _ROW_BYTES * np.arange(len(values))) // target_bytes
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    )
