"""Load a byte-level BPE vocabulary in ``tokenizer.json`` format and pre-tokenize texts with it.

The Unicode splitting rules come from the ``tokenizers`` package, because results must match its
character tables. They are applied to the distinct whitespace-delimited words in a shard. The
vocabulary must use an end-of-word suffix and discard whitespace, so that those words can be
processed independently.
"""

import json
import os
import re
import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from chronomart.llm.arrays import (
    build_binary_array,
    build_list_array,
    lengths_to_offsets,
    to_byte_buffers,
    expand_keys,
)
from chronomart.llm.words import NON_SPACE, split_words

DEFAULT_FILE = "word_bpe_49k.json"

# The byte-level alphabet maps these bytes to themselves and the rest to code points from 256 up.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_RENUMBERED = dict(enumerate(sorted(set(range(256)) - _PRINTABLE), start=256))

# A plain run is a word of Latin-1 letters followed by punctuation. This is the common case.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_MARKS = string.punctuation

# Pre-tokenization uses on the order of 100 times the input size in memory, so longer words are
# chunked. Each chunk boundary is validated against _BOUNDARY_CHARACTERS of context on either side.
CHUNK_CHARACTERS = 2**16
_BOUNDARY_CHARACTERS = 64


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded pre-tokens: ``numbers`` index ``distinct``, ``offsets`` delimit texts."""

    numbers: np.ndarray
    offsets: np.ndarray
    distinct: pa.Array


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: ``tokens`` by id, word-internal and word-final byte ids, and merge rules.

    ``ranks`` maps each mergeable pair to its rank, and ``merged`` maps each rank to the merged id.
    """

    tokens: list[str]
    inner_ids: list[int]
    final_ids: list[int]
    ranks: dict[tuple[int, int], int]
    merged: list[int]
    specials: dict[str, int]
    special_pattern: re.Pattern
    word_end: str
    normalizer: Normalizer
    pre_tokenizer: PreTokenizer
    splits_plain_runs: bool = False

    def pre_tokens(self, text: str, stretch: int = CHUNK_CHARACTERS) -> list[str]:
        """Split a text into special tokens and normalized pre-tokens, preserving their order.

        ``stretch`` is the target chunk size in characters. It affects memory use, not the result.
        """
        tokens = []
        for segment in self.special_pattern.split(text):
            if segment in self.specials:
                tokens.append(segment)
                continue
            for chunk, is_continuation in self._stretches(segment, stretch):
                chunk_tokens = self._cut(chunk)
                if is_continuation:
                    chunk_tokens[0] = tokens.pop() + chunk_tokens[0]
                tokens += chunk_tokens
        return tokens

    def split(self, texts: pa.Array) -> PreTokens:
        """Compute ``pre_tokens`` for a whole shard, with a vectorized fast path for plain runs."""
        words = split_words(texts, NON_SPACE, fold_case=False)
        distinct_words = words.vocabulary.view(pa.string())
        stripped_words = pc.ascii_rtrim(distinct_words, _MARKS)
        is_plain = pc.match_substring_regex(
            stripped_words, f"^[{_LETTERS}]*$"
        ).to_numpy(zero_copy_only=False)
        is_plain = is_plain & self.splits_plain_runs
        fallback_words = words.vocabulary.filter(~is_plain).to_pylist()
        token_lists = [
            _split_letters_and_punctuation(
                distinct_words.filter(is_plain),
                pc.binary_length(stripped_words).to_numpy()[is_plain],
            ),
            pa.array(
                [
                    self.pre_tokens(word.decode(errors="replace"))
                    for word in fallback_words
                ],
                pa.list_(pa.string()),
            ),
        ]
        token_lists = pa.concat_arrays(token_lists)
        row_indices = (
            np.where(
                is_plain, np.cumsum(is_plain), np.cumsum(~is_plain) + is_plain.sum()
            )
            - 1
        )
        encoded = token_lists.values.dictionary_encode()
        lookup = encoded.indices.to_numpy(), token_lists.offsets.to_numpy()
        return PreTokens(
            *expand_keys(row_indices[words.ids], words.offsets, *lookup),
            encoded.dictionary,
        )

    def _cut(self, text: str) -> list[str]:
        splits = self.pre_tokenizer.pre_tokenize_str(
            self.normalizer.normalize_str(text)
        )
        return [token_bytes(pre_token).decode() for pre_token, _ in splits]

    def _stretches(self, text: str, chunk_size: int) -> Iterator[tuple[str, bool]]:
        """Yield independently processable chunks and whether each starts inside a pre-token."""
        start = 0
        boundary = chunk_size + _BOUNDARY_CHARACTERS
        is_continuation = False
        while boundary + _BOUNDARY_CHARACTERS <= len(text):
            before = text[boundary - _BOUNDARY_CHARACTERS : boundary]
            after = text[boundary : boundary + _BOUNDARY_CHARACTERS]
            if (splits_token := self._is_inside_pre_token(before, after)) is None:
                boundary += _BOUNDARY_CHARACTERS - 1
            else:
                yield text[start:boundary], is_continuation
                start = boundary
                boundary = boundary + chunk_size + _BOUNDARY_CHARACTERS
                is_continuation = splits_token
        yield text[start:], is_continuation

    def _is_inside_pre_token(self, before: str, after: str) -> bool | None:
        """Return whether a boundary splits a pre-token, or None if it could change the result."""
        context = self.normalizer.normalize_str(before + after)
        # Combining marks can be reordered or composed over any distance, and code points unknown
        # to unicodedata may be combining marks.
        may_combine = unicodedata.category(after[0]).startswith(("M", "Cn"))
        if may_combine or self.special_pattern.search(context):
            return None
        left, right, combined = map(self._cut, (before, after, before + after))
        if combined == left + right:
            return False
        return (
            True
            if combined == [*left[:-1], "".join(left[-1:] + right[:1]), *right[1:]]
            else None
        )


def load_vocabulary(path: str | Path | None = None) -> Vocabulary:
    """Load a vocabulary file, defaulting to ``DEFAULT_FILE`` in the ``TOKENIZER_DIR`` directory."""
    raw_json = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
        "utf-8"
    )
    config = json.loads(raw_json)
    tokenizer = Tokenizer.from_str(raw_json)
    model = config["model"]
    token_to_id = model["vocab"]
    word_suffix = model.get("end_of_word_suffix")
    if (
        not word_suffix
        or not tokenizer.normalizer
        or "ByteLevel" not in str(config["pre_tokenizer"])
    ):
        raise ValueError(
            "the vocabulary must be byte-level BPE with a normalizer and word ends"
        )
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    id_to_token = {
        token_id: token for token, token_id in (token_to_id | special_tokens).items()
    }
    alphabet = sorted(map(chr, [*_PRINTABLE, *_RENUMBERED]), key=token_bytes)
    special_regex = "|".join(
        map(re.escape, sorted(special_tokens, key=len, reverse=True))
    )
    vocabulary = Vocabulary(
        tokens=[id_to_token[token_id] for token_id in range(len(id_to_token))],
        inner_ids=[token_to_id[character] for character in alphabet],
        final_ids=[token_to_id[character + word_suffix] for character in alphabet],
        ranks={
            (token_to_id[left], token_to_id[right]): rank
            for rank, (left, right) in enumerate(merges)
        },
        merged=[token_to_id[left + right] for left, right in merges],
        specials=special_tokens,
        special_pattern=re.compile(f"({special_regex or '(?!)'})"),
        word_end=word_suffix,
        normalizer=tokenizer.normalizer,
        pre_tokenizer=tokenizer.pre_tokenizer,
    )
    # Enable the fast path for plain runs only if it matches the tokenizer's output on a test input.
    fast_path_matches = vocabulary.pre_tokens(_LETTERS + _MARKS) == [
        _LETTERS.lower(),
        _MARKS,
    ]
    has_plain_special = any(
        set(token.rstrip(_MARKS)) <= set(_LETTERS) for token in special_tokens
    )
    return replace(
        vocabulary, splits_plain_runs=fast_path_matches and not has_plain_special
    )


def token_bytes(token: str) -> bytes:
    """Decode a token from the byte-level alphabet to raw bytes."""
    return token.translate(_RENUMBERED).encode("latin-1")


def _split_letters_and_punctuation(
    words: pa.Array, letter_byte_lengths: np.ndarray
) -> pa.ListArray:
    """Split each plain run into lowercased letters and punctuation, dropping empty parts."""
    data, offsets = to_byte_buffers(words)
    part_offsets = np.append(
        np.column_stack([offsets[:-1], offsets[:-1] + letter_byte_lengths]), offsets[-1]
    )
    is_non_empty = np.diff(part_offsets) > 0
    parts = (
        build_binary_array(data, part_offsets).view(pa.string()).filter(is_non_empty)
    )
    return build_list_array(pc.utf8_lower(parts), lengths_to_offsets(is_non_empty)[::2])
