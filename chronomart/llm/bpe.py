"""Byte-pair encoding and decoding of whole texts, without a shuffle.

Null text is treated as empty, each special token in a text encodes to a single id, and nothing is
added, truncated or padded. Every input row produces a result, even if its id is null or duplicated.
"""

from array import array
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, rtrim, struct

from chronomart.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    slice_by_weight,
    to_byte_buffers,
    expand_keys,
)
from chronomart.llm.shards import (
    SHARD_BYTES,
    map_batches,
    map_texts,
    unpack_passthrough_columns,
)
from chronomart.llm.vocabulary import Vocabulary, token_bytes

# Per-task memory budget for the cache of encoded pre-tokens, and the overhead per cache entry.
REMEMBERED_BYTES = 64 * 2**20
_CACHE_ENTRY_BYTES = 130

# Above this many symbols, links are stored in arrays: slower than lists, but a tenth of the size.
_LONG_PRE_TOKEN = 2**12


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise each document, returning its ``doc_id`` and token ``ids``."""
    encoder = _Encoder(vocabulary)
    return unpack_passthrough_columns(
        map_texts(docs_df, lambda texts: [encoder.encode(texts)], "ids array<int>")
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, readable: bool = False
) -> DataFrame:
    """Add (or replace) ``decoded``: the vocabulary strings of ``ids``, joined by spaces.

    This is the standard behaviour when the tokeniser file specifies no decoder. With ``readable``,
    tokens are converted back to bytes and only end-of-word markers become spaces, which gives the
    normalised text. Unknown and null ids are skipped, and a null list is treated as empty.
    """
    decoder = _Decoder(vocabulary, readable)
    packed_df = encoded_df.drop("decoded").select(
        struct("*").alias("row"), lit(b"").alias("bytes")
    )

    def decode_batches(batches):
        for batch in batches:
            lengths = batch["row"].field("ids").value_lengths().fill_null(0).to_numpy()
            for row_slice in slice_by_weight(lengths, SHARD_BYTES // 2):
                rows = batch["row"][row_slice]
                yield pa.record_batch(
                    {"row": rows, "bytes": decoder.decode(rows.field("ids"))}
                )

    text = col("bytes").cast("string")
    text = rtrim(make_valid_utf8(text)) if readable else text
    return map_batches(packed_df, decode_batches, packed_df.schema).select(
        "row.*", text.alias("decoded")
    )


def round_trip(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run the equivalent of ``encode`` then ``decode`` in one Python process per task, not two."""
    encoder = _Encoder(vocabulary)
    decoder = _Decoder(vocabulary, readable=False)

    def encode_and_decode(texts):
        ids = encoder.encode(texts)
        return ids, decoder.decode(ids)

    return unpack_passthrough_columns(
        map_texts(docs_df, encode_and_decode, "ids array<int>, decoded string")
    )


def pieces(pre_token: str, vocabulary: Vocabulary) -> list[int]:
    """Encode a pre-token to ids by merging its bytes in rank order, leftmost first, in O(n log n).

    Symbols form a doubly linked list between two sentinels, and each heap entry packs a pair's rank
    and position into one integer. The heap uses lazy deletion: a stale entry is detected by its
    outdated rank when popped, and skipped.
    """
    if pre_token in vocabulary.specials:
        return [vocabulary.specials[pre_token]]
    *inner, last = pre_token.encode()
    nodes = [
        None,
        *map(vocabulary.inner_ids.__getitem__, inner),
        vocabulary.final_ids[last],
        None,
    ]
    size, get_rank = len(nodes), vocabulary.ranks.get
    make_links = list if size < _LONG_PRE_TOKEN else partial(array, "i")
    prev_links = make_links(range(-1, size - 1))
    next_links = make_links(range(1, size + 1))
    ranks = list(map(get_rank, pairwise(nodes)))
    heap = [rank * size + pos for pos, rank in enumerate(ranks) if rank is not None]
    heapify(heap)
    while heap:
        rank, left = divmod(heappop(heap), size)
        if ranks[left] != rank:
            continue
        right = next_links[left]
        prev_pos = prev_links[left]
        next_pos = next_links[right]
        nodes[left] = symbol = vocabulary.merged[rank]
        nodes[right] = ranks[right] = None
        next_links[left], prev_links[next_pos] = next_pos, left
        ranks[prev_pos] = rank = get_rank((nodes[prev_pos], symbol))
        if rank is not None:
            heappush(heap, rank * size + prev_pos)
        ranks[left] = rank = get_rank((symbol, nodes[next_pos]))
        if rank is not None:
            heappush(heap, rank * size + left)
    return [symbol for symbol in nodes if symbol is not None]


class _Encoder:
    """BPE encoder with a size-bounded pre-token cache that is reused across shards."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self.known_bytes > REMEMBERED_BYTES:
            self.known, self.known_bytes = {}, 0
        pre_tokens = self.vocabulary.split(texts)
        get_cached = self.known.get
        distinct = pre_tokens.distinct.to_numpy(zero_copy_only=False)
        packed = pa.array(
            [get_cached(token) or self._learn(token) for token in distinct], pa.binary()
        )
        data, offsets = to_byte_buffers(packed)
        return build_list_array(
            *expand_keys(
                pre_tokens.numbers,
                pre_tokens.offsets,
                data.view(np.int32),
                offsets // 4,
            )
        )

    def _learn(self, pre_token: str) -> bytes:
        packed = self.known[pre_token] = array(
            "i", pieces(pre_token, self.vocabulary)
        ).tobytes()
        self.known_bytes += len(pre_token) + len(packed) + _CACHE_ENTRY_BYTES
        return packed


class _Decoder:
    def __init__(self, vocabulary: Vocabulary, readable: bool):
        def decode_token(token: str) -> bytes:
            if not readable:
                return token.encode()
            if token in vocabulary.specials:
                return token.encode() + b" "
            stripped = token.removesuffix(vocabulary.word_end)
            return token_bytes(stripped) + b" " * (stripped != token)

        self.strings = pa.array(map(decode_token, vocabulary.tokens), pa.binary())
        self.separator = b"" if readable else b" "

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self.strings))
        offsets = lengths_to_offsets(in_vocab)[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        return pc.binary_join(
            build_list_array(self.strings.take(ids[in_vocab]), offsets), self.separator
        )
