"""BagMinHash signatures of weighted word shingles (Ertl, KDD 2018).

Weights are discretized into unit levels. Each (shingle, level) pair has its own Poisson process, whose points map to
random signature slots. Each slot keeps the earliest point among the levels covered by the bag's weights, so two bags
match on a slot with probability equal to their weighted Jaccard similarity.

A range of levels is simulated as one combined process, which is bisected only while its first point is early enough
to affect the signature. The cost per shingle is thus logarithmic in its weight, and most need a single random draw.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from moodtide.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    counts_to_offsets,
    expand_run_lengths,
)
from moodtide.llm.words import hash_words


class Bags(NamedTuple):
    """Distinct ``shingles`` and their ``weights`` for a batch of texts, sorted by row index (``owners``), then hash."""

    owners: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return np.bincount(self.owners, self.weights).astype(np.int64)

    def units(self) -> np.ndarray:
        """Return a distinct hash per shingle occurrence, reducing multiset intersection to set intersection."""
        shingle_indices, levels = expand_run_lengths(self.weights)
        return self.shingles[shingle_indices] + levels.view(np.uint64) * GOLDEN_RATIO_64


def build_shingle_bags(texts: pa.Array, shingle_words: int) -> Bags:
    """Hash and count the shingles of ``shingle_words`` words in each text. A shorter text yields a single shingle."""
    words = hash_words(texts)
    word_counts = np.diff(words.offsets)
    padding = np.maximum(shingle_words - word_counts, 0)
    word_hashes = np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0)
    window_hashes = np.zeros(len(word_hashes) - shingle_words + 1, np.uint64)
    for shift in range(shingle_words):
        window_hashes = (
            window_hashes * GOLDEN_RATIO_64
            + word_hashes[shift : shift + len(window_hashes)]
        )

    shingle_counts = word_counts + padding - shingle_words + 1
    row_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    shingles = mix64(
        window_hashes[np.arange(len(row_indices)) + row_indices * (shingle_words - 1)]
    )
    for start, end in pairwise(counts_to_offsets(shingle_counts).tolist()):
        shingles[start:end].sort()
    run_starts = np.flatnonzero(
        np.concatenate(
            (
                [True],
                (shingles[1:] != shingles[:-1]) | (row_indices[1:] != row_indices[:-1]),
            )
        )
    )
    return Bags(
        row_indices[run_starts],
        shingles[run_starts],
        np.diff(run_starts, append=len(shingles)),
    )


def compute_bag_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Return one signature per bag, holding the hash of the earliest point in each of ``num_slots`` slots.

    Processes are simulated up to a time horizon by which most bags have filled every slot. The remaining bags are
    retried with a doubled horizon, so the result matches an unbounded simulation.
    """
    horizons = num_slots * (np.log(num_slots) + 2) / bags.sizes()
    min_times = np.full(len(horizons) * num_slots, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    while len(bags.owners):
        for row_indices, draws, times in _generate_poisson_points(
            *_init_poisson_processes(bags, horizons), horizons
        ):
            slot_indices = row_indices * num_slots + (
                ((draws >> np.uint64(40)).view(np.int64) * num_slots) >> 24
            )
            np.minimum.at(min_times, slot_indices, times)
            is_earliest = times == min_times[slot_indices]
            signatures[slot_indices[is_earliest]] = draws[is_earliest]
        is_incomplete = min_times.reshape(-1, num_slots).max(axis=1) >= horizons
        bags, horizons = (
            Bags(*(field[is_incomplete[bags.owners]] for field in bags)),
            2 * horizons,
        )
    return signatures.reshape(-1, num_slots)


def _init_poisson_processes(bags: Bags, horizons: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return row index, seed and first arrival time for each level within a weight that starts before the horizon.

    Bisection starts from the level ranges 1, 2, 3-4, 5-8 and so on. A random bit assigns a range's first point to one
    of its halves. Poisson processes are memoryless, so the other half restarts from that time.
    """
    shingle_indices, exponents = expand_run_lengths(np.frexp(bags.weights - 1)[1] + 1)
    low = (1 << exponents) >> 1
    width = np.maximum(low, 1)
    times = 0.0
    needs_draw = True
    leaves = []
    while len(shingle_indices):
        seeds = mix64(
            bags.shingles[shingle_indices]
            + (2 * low + width).view(np.uint64) * GOLDEN_RATIO_64
        )
        times = times + needs_draw * _exponential_variates(seeds) / width
        is_active = (times < horizons[bags.owners[shingle_indices]]) & (
            low < bags.weights[shingle_indices]
        )
        leaf_indices = np.flatnonzero(is_active & (width == 1))
        split_indices = np.flatnonzero(is_active & (width > 1))
        leaves.append(
            (
                bags.owners[shingle_indices[leaf_indices]],
                seeds[leaf_indices],
                times[leaf_indices],
            )
        )

        parent = np.repeat(split_indices, 2)
        half = np.tile((0, 1), len(split_indices))
        needs_draw = (seeds[parent] >> np.uint64(63)).view(np.int64) != half
        shingle_indices = shingle_indices[parent]
        width = width[parent] // 2
        times = times[parent]
        low = low[parent] + half * width
    return tuple(np.concatenate(arrays) for arrays in zip(*leaves))


def _generate_poisson_points(
    row_indices: np.ndarray, seeds: np.ndarray, times: np.ndarray, horizons: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, random draws and arrival times of unit-rate processes, in doubling blocks to the horizon."""
    yield row_indices, seeds, times
    block_size = 1
    while len(row_indices):
        draws = mix64(
            seeds
            + np.arange(block_size, 2 * block_size, dtype=np.uint64)[:, None]
            * GOLDEN_RATIO_64
        )
        next_times = times + np.cumsum(_exponential_variates(draws), axis=0)
        yield np.tile(row_indices, block_size), draws.ravel(), next_times.ravel()
        is_active = next_times[-1] < horizons[row_indices]
        row_indices = row_indices[is_active]
        seeds = seeds[is_active]
        times = next_times[-1, is_active]
        block_size = 2 * block_size


def _exponential_variates(draws: np.ndarray) -> np.ndarray:
    """Convert the low 40 bits of each draw to an exponential variate. The high bits select slots and range halves."""
    return -np.log(((draws & np.uint64(2**40 - 1)).view(np.int64) + 0.5) / 2**40)
