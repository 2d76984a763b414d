"""Suffix array construction for a single shard, using prefix doubling (Manber and Myers, 1993)."""

import numpy as np

from chronomart.llm.arrays import mark_duplicate_runs, mark_run_starts

# Terminator for each string in a collection; all other symbols are positive.
END = 0


def append_terminators(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``END`` to each string and return the updated symbols and string offsets."""
    return np.insert(symbols, offsets[1:], END), offsets + np.arange(len(offsets))


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the positions in a collection of terminated strings, sorted by suffix.

    A suffix stops at the end of its string, and equal suffixes are ordered by position. Each pass
    doubles the sorted prefix length and only processes the suffixes that are still tied.
    """
    size = len(symbols)
    keys, order = _sort_positions(symbols.astype(np.int64), np.arange(size), size)
    is_bucket_start = mark_run_starts(keys) | (keys == END)
    slots = np.arange(size)
    tied = order
    rank = np.empty(size, np.int64)
    prefix_length = 1
    while True:
        rank[tied] = np.maximum.accumulate(slots * is_bucket_start)
        unresolved = np.flatnonzero(mark_duplicate_runs(is_bucket_start))
        if not len(unresolved):
            return order
        slots, tied = slots[unresolved], tied[unresolved]
        keys, tied = _sort_positions(
            rank[tied] * size + rank[tied + prefix_length], tied, size
        )
        order[slots], is_bucket_start, prefix_length = (
            tied,
            mark_run_starts(keys),
            2 * prefix_length,
        )


def _sort_positions(
    keys: np.ndarray, positions: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by (key, position), bit-packed if they fit, as that is several times faster."""
    position_bits = size.bit_length()
    if int(keys.max(initial=0)).bit_length() + position_bits < 64:
        packed = np.sort(keys << position_bits | positions)
        return packed >> position_bits, packed & (2**position_bits - 1)
    order = np.lexsort((positions, keys))
    return keys[order], positions[order]
