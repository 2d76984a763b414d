"""Shingle sets and SuperMinHash signatures for a shard of texts.

See Ertl, "SuperMinHash - A New Minwise Hashing Algorithm for Jaccard Similarity Estimation" (2017).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from chronomart.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mark_run_starts,
)
from chronomart.llm.words import NON_SPACE, split_words

_EMPTY = np.iinfo(np.int64).max

# Each random value uses 24 bits to select a slot and 40 bits for the fraction added to the rank.
_SLOT_BITS, _FRACTION_BITS = 24, 40


@dataclass(frozen=True)
class ShingleSets:
    """Each text's distinct shingles, stored as sorted 64-bit ``hashes`` delimited by ``offsets``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self.offsets[text] : self.offsets[text + 1]]


def build_shingle_sets(
    texts: pa.Array, width: int, perfect: bool = False
) -> ShingleSets:
    """Build each text's set of ``width``-word shingles.

    A shorter text produces one shingle, and a text without words produces none. ``perfect`` hashes
    never collide, but are only comparable within a single call.
    """
    words = split_words(texts, NON_SPACE)
    symbols = words.ids + 1 if perfect else words.vocabulary_hashes()[words.ids]
    # Pad the end of each text so that a short text still produces one full shingle.
    padded = np.insert(symbols, words.offsets[1:].repeat(width), 0)
    hashes = (_perfect_hash_shingles if perfect else _hash_shingles)(padded, width)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = hashes[
        concat_ranges(words.offsets[:-1] + width * np.arange(len(counts)), counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_mask = mark_run_starts(hashes, lengths_to_parent_indices(counts))
    return ShingleSets(
        hashes[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]
    )


def compute_signatures(shingle_sets: ShingleSets, num_slots: int) -> np.ndarray:
    """Return one SuperMinHash signature row per shingle set.

    Two signatures match in a slot with probability equal to the Jaccard index of their sets.

    Each element generates a random permutation of the slots and gives the slot at each rank the
    candidate value ``rank + fraction``. Using each rank only once correlates the slots, which
    lowers the variance. All permutations advance one rank at a time, and a set stops early once no
    later candidate can lower the minimum in any of its slots.
    """
    signatures = np.full((len(shingle_sets.sizes), num_slots), _EMPTY)
    seeds = shingle_sets.hashes
    set_indices = lengths_to_parent_indices(shingle_sets.sizes)
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(seeds)
    )
    base_offsets = np.arange(len(seeds)) * num_slots
    is_active = shingle_sets.sizes > 0
    for rank in range(num_slots):
        seeds = seeds + GOLDEN_GAMMA
        random_bits = mix64(seeds).view(np.int64)
        swap_offsets = (random_bits & (2**_SLOT_BITS - 1)) * (
            num_slots - rank
        ) >> _SLOT_BITS
        fractions = (random_bits >> _SLOT_BITS) & (2**_FRACTION_BITS - 1)
        swap_indices = base_offsets + rank + swap_offsets
        flat_indices = set_indices * num_slots + permutations[swap_indices]
        permutations[swap_indices] = permutations[base_offsets + rank]
        np.minimum.at(
            signatures.ravel(), flat_indices, (rank << _FRACTION_BITS) + fractions
        )

        is_active[is_active] = signatures[is_active].max(axis=1) == _EMPTY
        remaining = np.flatnonzero(is_active[set_indices])
        if not len(remaining):
            break
        seeds = seeds[remaining]
        set_indices = set_indices[remaining]
        base_offsets = base_offsets[remaining]
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each signature into one 64-bit LSH key per band of adjacent slots."""
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for values in (
        signatures.view(np.uint64)
        .reshape(len(signatures), num_bands, -1)
        .transpose(2, 0, 1)
    ):
        keys = mix64(keys + values)
    return keys.view(np.int64)


def _hash_shingles(symbols: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(len(symbols) - width + 1, np.uint64)
    for offset in range(width):
        hashes = mix64(hashes + symbols[offset : offset + len(hashes)])
    return hashes


def _perfect_hash_shingles(symbols: np.ndarray, width: int) -> np.ndarray:
    """Encode shingles as integers with one digit per symbol; dictionary-encode to avoid overflow."""
    base = int(symbols.max()) + 1
    codes = np.zeros(len(symbols) - width + 1, np.int64)
    for offset in range(width):
        if (int(codes.max()) + 1) * base > 2**63:
            codes = (
                pa.array(codes).dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        codes = codes * base + symbols[offset : offset + len(codes)]
    return codes
