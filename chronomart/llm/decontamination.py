"""Benchmark decontamination with suffix arrays of the training text.

Each shard of documents gets a word-level suffix array, which is binary-searched for every suffix of
every benchmark item. The benchmark is sent to the executors, so the corpus is never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Null and
empty texts have no words and match nothing. Every input row gets its own result, even if its id is
null or duplicated. Items that share an id count as one; an item with a null id still matches.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    count,
    greatest,
    inline,
    lit,
    min_by,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from chronomart.llm.arrays import (
    lengths_to_parent_indices,
    find_parent_indices,
    slice_by_weight,
    concat_ranges,
    build_record_lists,
)
from chronomart.llm.shards import SHARD_BYTES, Columns, map_texts, checkpoint_rows
from chronomart.llm.suffixes import END, build_suffix_array, append_terminators
from chronomart.llm.words import ALPHANUMERIC, Words, split_words

WINDOW_WORDS = 10

# Bytes of benchmark text sent to the executors per pass. A larger benchmark takes several passes.
BLOCK_BYTES = 16 * 2**20

# Number of match occurrences that a task materialises at once.
OCCURRENCES_PER_BATCH = 2**20

_MATCHES_TYPE = (
    "array<struct<start long, length long, item_id string, item_start long>>"
)
_ABSENT = -1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the spans of each document that match the ``benchmark`` (``item_id``, ``text``).

    A match is at least ``window`` consecutive words of an item, or the whole of a shorter item.
    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by any match) and
    ``matches``: each maximal match's ``length``, ``start`` in the document, ``item_id`` (as a
    string) and ``item_start``. Positions are zero-based word offsets.
    """
    results = _search_benchmark(docs, benchmark, window, block_bytes, ["doc_id"])
    return results.select(
        "row.doc_id", "n_words", _count_covered_words().alias("n_hit"), "matches"
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` that have no benchmark matches, unchanged."""
    results = _search_benchmark(docs, benchmark, window, block_bytes, ["*"])
    return results.filter(size("matches") == 0).select("row.*")


def get_longest_matches(contamination: DataFrame) -> DataFrame:
    """Return each leaked item's longest match and match count from ``find_contamination``."""
    matches = contamination.select("doc_id", inline("matches"))
    span = struct("length", "doc_id", "start", "item_start")
    longest = min_by(span, struct(-col("length"), span))
    per_item = matches.groupBy("item_id").agg(
        longest.alias("quote"), count("*").alias("quotes")
    )
    return per_item.select("item_id", "quote.*", "quotes")


def _search_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    block_bytes: int,
    passthrough_columns: Sequence[str],
) -> DataFrame:
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    blocks = list(
        _split_into_blocks(items.filter(col("text") != "").distinct(), block_bytes)
    )
    results = docs.select(
        struct(*passthrough_columns).alias("row"),
        "text",
        array().cast(_MATCHES_TYPE).alias("matches"),
    )
    for block in blocks:
        has_more_blocks = block is not blocks[-1]
        retained_columns = ["row", "text"] if has_more_blocks else ["row"]
        table = block.toArrow()
        words = split_words(table["text"].combine_chunks(), ALPHANUMERIC)
        kernel = partial(
            _match_shard,
            _BenchmarkItems(table["item_id"].combine_chunks(), words, window),
        )
        # Search cost per shard is proportional to block size, so large blocks get larger shards.
        shard_bytes = max(SHARD_BYTES, table.nbytes)
        block_results = map_texts(
            results,
            kernel,
            f"n_words long, new {_MATCHES_TYPE}",
            [*retained_columns, "matches"],
            shard_bytes,
        )
        matches = sort_array(concat("row.matches", "new")).alias("matches")
        results = block_results.select(
            *(f"row.{name}" for name in retained_columns), "n_words", matches
        )
        if has_more_blocks:
            results = checkpoint_rows(results)
    return results


def _split_into_blocks(
    items: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Recursively split the items by hash until each block fits ``max_bytes`` or has one item."""
    n_items, total_bytes = items.agg(count("*"), F.sum(octet_length("text"))).first()
    if n_items <= 1 or total_bytes <= max_bytes:
        yield items
        return
    bucket = pmod(xxhash64(lit(depth), "item_id", "text"), lit(2))
    for bucket_id in (0, 1):
        yield from _split_into_blocks(
            items.filter(bucket == bucket_id), max_bytes, depth + 1
        )


def _count_covered_words() -> Column:
    """Count the words covered by at least one match. Matches must be sorted by start."""

    def add_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        n_covered = acc["words"] + end - greatest(acc["end"], match["start"])
        return struct(end.alias("end"), n_covered.alias("words"))

    zero = lit(0).cast("long")
    return aggregate(
        "matches", struct(zero.alias("end"), zero.alias("words")), add_match
    )["words"]


@dataclass(frozen=True)
class _BenchmarkItems:
    ids: pa.Array
    words: Words
    window: int


def _match_shard(items: _BenchmarkItems, texts: pa.Array) -> Columns:
    words = split_words(texts, ALPHANUMERIC)
    corpus, doc_offsets = append_terminators(words.ids + 1, words.offsets)
    queries, item_offsets = append_terminators(
        items.words.ids_in(words.vocabulary) + 1, items.words.offsets
    )
    queries[queries == END] = _ABSENT
    item_by_position = lengths_to_parent_indices(np.diff(item_offsets))
    min_lengths = np.clip(items.words.counts, 1, items.window)[item_by_position]
    suffix_array = build_suffix_array(corpus)

    match_batches = [np.empty((3, 0), np.int64)]
    for length, suffixes, first_rows, counts in _find_longest_matches(
        corpus, suffix_array, queries, min_lengths
    ):
        for batch in slice_by_weight(counts, OCCURRENCES_PER_BATCH):
            corpus_starts = suffix_array[
                concat_ranges(first_rows[batch], counts[batch])
            ]
            query_starts = np.repeat(suffixes[batch], counts[batch])
            # A match that extends to the left is part of the preceding suffix's match.
            is_maximal = corpus[corpus_starts - 1] != queries[query_starts - 1]
            match_batches.append(
                np.stack(
                    [corpus_starts, query_starts, np.full(len(corpus_starts), length)]
                )[:, is_maximal]
            )
    matches = np.concatenate(match_batches, axis=1)
    corpus_starts, query_starts, lengths = matches[:, np.argsort(matches[0])]
    doc_indices = find_parent_indices(doc_offsets, corpus_starts)
    item_indices = item_by_position[query_starts]
    return words.counts, build_record_lists(
        len(texts),
        doc_indices,
        start=corpus_starts - doc_offsets[doc_indices],
        length=lengths,
        item_id=items.ids.take(item_indices),
        item_start=query_starts - item_offsets[item_indices],
    )


def _find_longest_matches(
    corpus: np.ndarray,
    suffix_array: np.ndarray,
    queries: np.ndarray,
    min_lengths: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Narrow every query suffix's interval of the suffix array, one word at a time.

    Rows that leave an interval after ``length`` words share exactly that many with the suffix.
    Yields ``length``, suffixes, first rows and row counts for matches that reach ``min_lengths``.
    """
    suffixes = np.flatnonzero(queries != _ABSENT)
    first_words = corpus[suffix_array]
    low = np.searchsorted(first_words, queries[suffixes], side="left")
    high = np.searchsorted(first_words, queries[suffixes], side="right")
    length = 1
    while len(suffixes):
        next_words = corpus[length:]
        targets = queries[suffixes + length]
        new_low = _bisect(next_words, suffix_array, low, high, targets)
        new_high = _bisect(next_words, suffix_array, new_low, high, targets + 1)
        for start, end in (low, new_low), (new_high, high):
            has_match = (length >= min_lengths[suffixes]) & (start < end)
            if has_match.any():
                yield length, suffixes[has_match], start[has_match], (end - start)[
                    has_match
                ]
        is_active = new_low < new_high
        suffixes = suffixes[is_active]
        low = new_low[is_active]
        high = new_high[is_active]
        length = length + 1


def _bisect(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Return the first row in each suffix array interval whose symbol is at least its target."""
    low, high = low.copy(), high.copy()
    pending = np.flatnonzero(low < high)
    while len(pending):
        middle = (low[pending] + high[pending]) // 2
        is_below = symbols[suffix_array[middle]] < targets[pending]
        low[pending[is_below]] = middle[is_below] + 1
        high[pending[~is_below]] = middle[~is_below]
        pending = pending[low[pending] < high[pending]]
    return low
