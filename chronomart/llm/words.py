"""Vectorized word splitting for a shard of texts, without allocating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chronomart.llm.arrays import (
    GOLDEN_GAMMA,
    build_binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffers,
)


def _byte_class(members: bytes) -> bytes:
    return bytes(byte in members for byte in range(256))


# Word-character lookup tables, with one flag per byte value. Both include all non-ASCII bytes.
ALPHANUMERIC = _byte_class(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)
NON_SPACE = _byte_class(bytes(set(range(256)) - set(string.whitespace.encode())))


@dataclass(frozen=True)
class Words:
    """A shard's words, flattened and dictionary-encoded as ``ids`` into its own ``vocabulary``.

    The words of text ``i`` are ``ids[offsets[i]:offsets[i + 1]]``. ``followers`` holds the byte
    after each word, or a space at the end of a text.
    """

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array
    followers: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def ids_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in another vocabulary, or -1 if it is missing."""
        return (
            pc.index_in(self.vocabulary, vocabulary).fill_null(-1).to_numpy()[self.ids]
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry that is stable across shards."""
        data, offsets = to_byte_buffers(self.vocabulary)
        positions = concat_ranges(np.ones(len(offsets) - 1, np.int64), np.diff(offsets))
        byte_hashes = mix64((positions * 256 + data).view(np.uint64) * GOLDEN_GAMMA)
        return mix64(np.add.reduceat(byte_hashes, offsets[:-1]))


def split_words(texts: pa.Array, alphabet: bytes, fold_case: bool = True) -> Words:
    """Split each text into maximal runs of ``alphabet`` bytes.

    ``fold_case`` lowercases A-Z only. Null texts produce no words.
    """
    data, offsets = to_byte_buffers(texts)
    # Insert a space before, between and after the texts so that no word crosses a text boundary.
    padded = np.insert(data, offsets, ord(" ")).tobytes()
    is_word_byte = np.frombuffer(padded.translate(alphabet), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts, ends = boundaries[0::2], boundaries[1::2]
    word_bytes = np.frombuffer(padded.lower() if fold_case else padded, np.uint8)[
        is_word_byte
    ]
    encoded = build_binary_array(
        word_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    word_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    next_bytes = np.frombuffer(padded, np.uint8)[1:][ends]
    return Words(
        encoded.indices.to_numpy(), word_offsets, encoded.dictionary, next_bytes
    )
