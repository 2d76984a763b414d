"""Merge Burrows-Wheeler transforms (BWTs) by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014). As in
Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap algorithm" (2017), it tracks the
blocks of suffixes that are still tied, which yields longest common prefix (LCP) lengths and lets
later passes skip resolved rows. Suffixes of different shards are never compared or sorted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from chronomart.llm.arrays import (
    mark_duplicate_runs,
    lengths_to_offsets,
    mark_run_starts,
)
from chronomart.llm.suffixes import END, build_suffix_array, append_terminators


@dataclass(frozen=True)
class ShardTransform:
    """The BWT of one shard of strings, with one row per suffix in sorted order.

    ``preceding`` is the symbol before each suffix (``END`` before a whole string), and ``labels``
    holds the label of its first byte (-1 for an empty suffix).
    """

    preceding: np.ndarray
    labels: np.ndarray

    def last_to_first(self) -> np.ndarray:
        """Return the LF mapping: for each row, the row of the suffix that is one symbol longer."""
        rows = np.empty(len(self.preceding), np.int64)
        rows[np.argsort(self.preceding, kind="stable")] = np.arange(len(rows))
        return rows


@dataclass(frozen=True)
class MergeResult:
    """The result of a BWT merge, with rows numbered consecutively across shards.

    ``common`` is each suffix's maximum LCP length with any other suffix, capped at the merge depth.
    ``repeated`` lists the rows that reach that depth, in merged order. ``interval_starts`` splits
    them into groups that share the same prefix.
    """

    labels: np.ndarray
    common: np.ndarray
    repeated: np.ndarray
    interval_starts: np.ndarray


def transform_shard(
    data: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> ShardTransform:
    """Compute the BWT of a shard of UTF-8 fragments, given per-byte ``labels``."""
    # UTF-8 never uses byte 255, so bytes can be shifted up by one to make END the smallest symbol.
    symbols, _ = append_terminators(data + np.uint8(1), offsets)
    suffix_array = build_suffix_array(symbols)
    return ShardTransform(
        symbols[suffix_array - 1], np.insert(labels, offsets[1:], -1)[suffix_array]
    )


def merge(shards: Sequence[ShardTransform], depth: int) -> MergeResult:
    """Interleave the shards' rows until they are ordered by their first ``depth`` symbols.

    The interleave starts as one block of concatenated shards. Each pass stable-sorts its rows by
    preceding symbol, which orders the extended suffixes by one more symbol.
    """
    shard_offsets = lengths_to_offsets([len(shard.preceding) for shard in shards])
    preceding = np.concatenate([shard.preceding for shard in shards])
    lf_mapping = np.concatenate(
        [shard.last_to_first() + offset for shard, offset in zip(shards, shard_offsets)]
    )

    lcp_lengths = np.zeros(shard_offsets[-1], np.int32)
    interleave = np.arange(shard_offsets[-1])
    block_ids = np.zeros(shard_offsets[-1], np.int32)
    for length in range(1, depth + 1):
        symbols = preceding[interleave]
        order = np.argsort(symbols, kind="stable")[np.count_nonzero(symbols == END) :]
        is_run_start = mark_run_starts(symbols[order], block_ids[order])
        is_tied = mark_duplicate_runs(is_run_start)
        interleave = lf_mapping[interleave[order[is_tied]]]
        block_ids = np.cumsum(is_run_start[is_tied], dtype=np.int32)
        lcp_lengths[interleave] = length
    labels = np.concatenate([shard.labels for shard in shards])
    return MergeResult(
        labels, lcp_lengths, interleave, np.flatnonzero(mark_run_starts(block_ids))
    )
