"""Per-document BPE token counts, computed without materialising each document's token ids.

BPE runs once per distinct pre-token in the corpus to build a table of piece counts. Documents are
then aggregated into pre-token frequencies and joined with that table in two parts. A bounded number
of the most frequent pre-tokens, which would be the join's hot keys and most of its rows, are looked
up and summed map-side. Only the remaining frequencies are shuffled, and any hot keys among them,
such as a long separator line, are salted.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from chronomart.llm.arrays import lengths_to_parent_indices, build_record_lists
from chronomart.llm.bpe import pieces
from chronomart.llm.shards import (
    Columns,
    map_shards,
    map_texts,
    checkpoint_rows,
    unpack_passthrough_columns,
)
from chronomart.llm.vocabulary import Vocabulary
from chronomart.operators.salting import Salting

# Count and length limits for the pre-token lookup sent to every task: 16 MB at most.
COMMON_PRE_TOKENS = 250_000
COMMON_BYTES = 64


def count_pre_token_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``pre_token`` with its counts of ``occurrences`` and BPE ``pieces``."""

    def count_pieces(shard):
        counts = [
            len(pieces(token, vocabulary)) for token in shard["pre_token"].to_pylist()
        ]
        yield shard["pre_token"], shard["occurrences"], counts

    shard_counts = map_shards(
        docs.select(col("text").cast("string")),
        partial(_count_shard_pre_tokens, vocabulary),
        "pre_token string, occurrences long",
    )
    corpus_counts = shard_counts.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return map_shards(
        corpus_counts, count_pieces, "pre_token string, occurrences long, pieces long"
    )


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_common_pre_tokens: int = COMMON_PRE_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` (the ``bpe.encode`` output length).

    Null text is treated as empty. Returns one row per input row, even for null or duplicate ids.
    ``max_common_pre_tokens`` only affects the query plan, not the result.
    """
    piece_counts = checkpoint_rows(count_pre_token_pieces(docs, vocabulary))
    is_short = octet_length("pre_token") <= COMMON_BYTES
    most_frequent = (
        piece_counts.filter(is_short)
        .orderBy(desc("occurrences"))
        .limit(max_common_pre_tokens)
        .toArrow()
    )
    common = dict(
        zip(most_frequent["pre_token"].to_pylist(), most_frequent["pieces"].to_pylist())
    )
    frequency_cutoff = min(
        most_frequent["occurrences"].to_pylist(), default=float("inf")
    )
    other_pre_tokens = piece_counts.filter(
        ~is_short | (col("occurrences") <= frequency_cutoff)
    )

    num_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    frequencies = map_texts(
        docs.select("doc_id", "text", num_bytes.alias("n_bytes")),
        partial(_count_document_pre_tokens, vocabulary, common),
        "common_tokens long, others array<struct<pre_token string, frequency long>>",
        carry=["doc_id", "n_bytes"],
    )
    # Checkpoint immediately so the generated row ids stay stable if a downstream task is retried.
    indexed_docs = checkpoint_rows(
        unpack_passthrough_columns(frequencies).withColumn(
            "number", monotonically_increasing_id()
        )
    )
    other_counts = (
        Salting.of(other_pre_tokens.select("pre_token", "occurrences"))
        .join(
            indexed_docs.select("number", inline("others")),
            other_pre_tokens,
            "pre_token",
        )
        .groupBy("number")
        .agg(F.sum(col("frequency") * col("pieces")).alias("other_tokens"))
    )
    num_tokens = col("common_tokens") + coalesce("other_tokens", lit(0))
    return indexed_docs.join(other_counts, "number", "left").select(
        "doc_id", "n_bytes", num_tokens.alias("n_tokens")
    )


def _count_shard_pre_tokens(
    vocabulary: Vocabulary, shard: pa.RecordBatch
) -> Iterator[Columns]:
    pre_tokens = vocabulary.split(shard["text"])
    yield pre_tokens.distinct, np.bincount(pre_tokens.numbers)


def _count_document_pre_tokens(
    vocabulary: Vocabulary, common: dict[str, int], texts: pa.Array
) -> Columns:
    pre_tokens = vocabulary.split(texts)
    occurrences = (
        lengths_to_parent_indices(np.diff(pre_tokens.offsets)) << 32
        | pre_tokens.numbers
    )
    pairs, frequencies = np.unique(occurrences, return_counts=True)
    rows = pairs >> 32
    pre_token_ids = pairs & 0xFFFFFFFF

    piece_counts = [
        common.get(token, 0)
        for token in pre_tokens.distinct.to_numpy(zero_copy_only=False)
    ]
    token_counts = np.array(piece_counts, np.int64)[pre_token_ids] * frequencies
    is_unmatched = token_counts == 0
    unmatched_fields = {
        "pre_token": pre_tokens.distinct.take(pre_token_ids[is_unmatched]),
        "frequency": frequencies[is_unmatched],
    }
    common_totals = np.bincount(rows, token_counts, len(texts)).astype(np.int64)
    return common_totals, build_record_lists(
        len(texts), rows[is_unmatched], **unmatched_fields
    )
