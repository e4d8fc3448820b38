"""Linear-time construction of a shard's suffix array (SA-IS) and permuted longest common prefix (LCP) array.

Based on Nong, Zhang and Chan (DCC 2009), and Kärkkäinen, Manzini and Puglisi (CPM 2009).
"""

import numpy as np

from moodtide.llm.arrays import counts_to_offsets, expand_run_lengths


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of ``data`` in lexicographic order."""
    return _sorted_suffixes(np.append(data.astype(np.int64) + 1, 0))[1:]


def permuted_lcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, for each position, the LCP length of its suffix and the preceding suffix in sorted order.

    In text order the length decreases by at most one per position, so no symbol is matched twice.
    """
    predecessors = np.full(len(data), len(data))
    predecessors[suffixes[1:]] = suffixes[:-1]
    symbols = [*data.tolist(), None]
    lengths = []
    length = 0
    for position, predecessor in enumerate(predecessors.tolist()):
        while symbols[position + length] == symbols[predecessor + length]:
            length += 1
        lengths.append(length)
        if length:
            length -= 1
    return np.array(lengths, np.int64)


def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of a text terminated by a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _is_s_type(text)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms)

    suffixes = _induced_sort(text, is_s_type, lms_positions)
    seeds = suffixes[is_lms[suffixes]]
    names = _name_lms_substrings(text, lms_positions, (np.cumsum(is_lms) - 1)[seeds])
    if names.max() + 1 < len(names):
        seeds = lms_positions[_sorted_suffixes(names)]
    return _induced_sort(text, is_s_type, seeds)


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes, which sort before the next suffix. The next different symbol decides for a whole run."""
    deltas = np.diff(text, append=1)
    run_ends = np.flatnonzero(deltas)
    return np.repeat(deltas[run_ends] > 0, np.diff(run_ends, prepend=-1))


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Place the LMS seeds at their bucket ends, then induce L-type suffixes forwards and S-type suffixes backwards."""
    bounds = counts_to_offsets(np.bincount(text))
    suffixes = memoryview(
        _place_seeds_at_bucket_ends(text, seeds, bounds[1:])
    )  # Unlike a list of ints, this fits in the CPU cache.

    heads = bounds[:-1].tolist()
    preceding_l_symbols = np.append(0, text * ~is_s_type).tolist()
    for position in suffixes:
        if symbol := preceding_l_symbols[position]:
            slot = heads[symbol]
            suffixes[slot], heads[symbol] = position - 1, slot + 1

    tails = bounds[1:].tolist()
    preceding_s_symbols = np.append(0, text * is_s_type).tolist()
    for position in suffixes[::-1]:
        if symbol := preceding_s_symbols[position]:
            slot = tails[symbol] = tails[symbol] - 1
            suffixes[slot] = position - 1
    return np.array(suffixes, np.int64)


def _place_seeds_at_bucket_ends(
    text: np.ndarray, seeds: np.ndarray, bucket_ends: np.ndarray
) -> np.ndarray:
    """Initialise a suffix array with only the seeds, placed at the end of each symbol's bucket in their input order."""
    seeds = seeds[
        np.argsort(
            text[seeds].astype(np.min_scalar_type(len(bucket_ends))), kind="stable"
        )
    ]
    free_slots = bucket_ends - np.cumsum(
        np.bincount(text[seeds], minlength=len(bucket_ends))
    )
    suffixes = np.zeros(len(text), np.int32)
    suffixes[free_slots[text[seeds]] + np.arange(len(seeds))] = seeds
    return suffixes


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sort_order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the LMS (leftmost S-type) substrings in ``sort_order``. Equal substrings share a rank."""
    starts = lms_positions[sort_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[sort_order] + 1
    differs = lengths[1:] != lengths[:-1]
    pair_indices, offsets = expand_run_lengths(np.where(differs, 0, lengths[1:]))
    differs[
        pair_indices[
            text[starts[pair_indices] + offsets]
            != text[starts[pair_indices + 1] + offsets]
        ]
    ] = True
    names = np.empty(len(lms_positions), np.int64)
    names[sort_order] = counts_to_offsets(differs)
    return names
