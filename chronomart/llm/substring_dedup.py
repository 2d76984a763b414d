"""Exact substring deduplication by merging per-shard Burrows-Wheeler transforms (BWTs).

A single corpus-wide merge would shuffle the corpus once per byte of the window. Instead, the corpus
is partitioned so that identical windows always end up in the same small merge:

1. Each window's *anchor* is the minimum hash of its shorter substrings (a minimizer), so identical
   windows share an anchor. Consecutive windows with the same anchor form a *segment*.
2. A segment whose anchor is unique in the corpus has no duplicates. The rest are *candidates*.
3. Candidates are grouped by anchor and deduplicated, keeping the earliest. Hot anchors, which have
   many distinct segments, are resegmented with longer anchors to bound the size of every group.
4. Each task computes and merges the BWTs of its shards of segments. The resulting common prefix
   lengths and repeated intervals identify the first occurrence of every window; all other
   candidate windows are removed.

Hashes are only used for partitioning. Window equality is always determined by comparing bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from chronomart.llm import burrows_wheeler
from chronomart.llm.arrays import (
    GOLDEN_GAMMA,
    build_binary_array,
    mark_duplicate_runs,
    flatten_record_lists,
    merge_ranges,
    lengths_to_offsets,
    find_parent_indices,
    slice_by_weight,
    concat_ranges,
    to_byte_buffers,
    build_record_lists,
    mark_run_starts,
)
from chronomart.llm.shards import (
    SHARD_BYTES,
    Columns,
    arrow_schema,
    to_record_batch,
    split_into_shards,
    map_batches,
    map_shards,
    checkpoint_rows,
    checkpoint_with_count,
)
from chronomart.operators.salting import (
    GROUP_SIZE_COLUMN,
    group_size_agg,
    salted_join_groups,
)

WINDOW_BYTES = 100

# Anchors with more distinct segments than this are resegmented. Each segment is under two windows.
HOT_ANCHOR_SEGMENTS = 10_000

SHARDS_PER_MERGE = 4

# Batch sizes for hashing and merging; small enough for the working arrays to stay in cache.
BLOCK_BYTES = 2**17
MERGE_BYTES = 2**20

# A document is keyed by the sort rank of its id and a hash of its text.
_DOCUMENT_KEY = ["rank", "text_hash"]
_POSITION_SCHEMA = "rank long, text_hash long, start int"
_SPANS_TYPE = "array<struct<start long, end long>>"
_MAX_RANK = 2**63 - 1


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    hot_anchor_segments: int = HOT_ANCHOR_SEGMENTS,
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that has an earlier occurrence.

    Occurrences are ordered by document id, then by offset. Returns one row per input row:
    ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed UTF-8 byte ranges, ``end`` exclusive)
    and ``kept`` (the remaining bytes; a span boundary may split a multi-byte character).

    Null text is treated as empty. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and each get its result.
    """
    if window < 8:
        raise ValueError("the window must have at least 8 bytes")
    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    texts = docs.select(
        "doc_id",
        coalesce(col("doc_id").cast("long"), lit(_MAX_RANK)).alias("rank"),
        xxhash64(text_bytes).alias("text_hash"),
        text_bytes.alias("bytes"),
    )
    anchor = max(8, window // 24 * 8)
    candidates = checkpoint_rows(_find_candidate_segments(texts, window, anchor))
    annotated_docs = checkpoint_rows(
        texts.join(candidates, _DOCUMENT_KEY, "left"), bulky=True
    )
    candidate_docs = annotated_docs.filter(col("suspects").isNotNull())

    segments = map_shards(
        candidate_docs.drop("doc_id"),
        partial(_extract_candidate_segments, window),
        f"{_POSITION_SCHEMA}, anchor long, bytes binary",
    )
    segment_dfs = _split_hot_anchors(segments, window, anchor, hot_anchor_segments)
    first_occurrences = _find_first_occurrences(
        reduce(DataFrame.unionByName, segment_dfs), window
    )
    first_occurrences = first_occurrences.groupBy(*_DOCUMENT_KEY).agg(
        collect_list(struct("start", "windows")).alias("firsts")
    )
    deduplicated_docs = map_shards(
        candidate_docs.join(checkpoint_rows(first_occurrences), _DOCUMENT_KEY, "left"),
        partial(_remove_duplicate_spans, window),
        f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept binary",
    )
    unchanged_docs = annotated_docs.filter(col("suspects").isNull()).select(
        "doc_id", octet_length("bytes"), array().cast(_SPANS_TYPE), "bytes"
    )
    return deduplicated_docs.union(unchanged_docs)


def _find_candidate_segments(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """Return each document's segments whose anchor occurs more than once in the corpus."""

    def extract_anchors(shard):
        yield [_split_into_segments(shard["bytes"], window, anchor)[-1]]

    def extract_segments(shard):
        rows, *segments = _split_into_segments(shard["bytes"], window, anchor)
        yield shard["rank"].take(rows), shard["text_hash"].take(rows), *segments

    anchors = map_shards(texts.select("bytes"), extract_anchors, "anchor long")
    duplicate_anchors = checkpoint_rows(
        anchors.groupBy("anchor")
        .agg(group_size_agg())
        .filter(col(GROUP_SIZE_COLUMN) > 1)
    )
    segments = map_shards(
        texts.drop("doc_id"),
        extract_segments,
        f"{_POSITION_SCHEMA}, windows int, anchor long",
    )
    return (
        salted_join_groups(segments, duplicate_anchors, "anchor", "left_semi")
        .groupBy(*_DOCUMENT_KEY)
        .agg(collect_set(struct("start", "windows", "anchor")).alias("suspects"))
    )


def _split_hot_anchors(
    segments: DataFrame, window: int, anchor: int, max_segments: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of distinct segments at their earliest positions, resegmenting hot anchors.

    Once anchors are as long as windows, each has one distinct segment, barring hash collisions.
    """
    earliest_position = F.min(struct(*_DOCUMENT_KEY, "start")).alias("place")
    while True:
        grouped = segments.groupBy("anchor", "bytes").agg(earliest_position)
        distinct = checkpoint_rows(
            grouped.select("place.*", "anchor", "bytes"), bulky=True
        )
        segment_counts = distinct.groupBy("anchor").count()
        hot_anchors, num_hot = checkpoint_with_count(
            segment_counts.filter(col("count") > max_segments).select("anchor")
        )
        if not num_hot or anchor == window:
            yield distinct
            return
        yield distinct.join(hot_anchors, "anchor", "left_anti")
        anchor = min(2 * anchor, window)
        segments = map_shards(
            distinct.join(hot_anchors, "anchor", "left_semi"),
            partial(_resegment_shard, window, anchor),
            f"{_POSITION_SCHEMA}, anchor long, bytes binary",
        )


def _find_first_occurrences(segments: DataFrame, window: int) -> DataFrame:
    """Return runs of windows with no earlier occurrence, as a ``start`` and a ``windows`` count."""
    schema_ddl = f"{_POSITION_SCHEMA}, windows int"
    schema = arrow_schema(schema_ddl)

    def process_partition(batches):
        for group in _rebatch_by_anchor(batches):
            yield to_record_batch(_merge_group(window, group), schema)

    return map_batches(
        segments.repartition("anchor").sortWithinPartitions("anchor"),
        process_partition,
        schema_ddl,
    )


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by anchor into small batches, keeping each anchor's rows together."""
    buffered = []
    for shard in split_into_shards(batches, MERGE_BYTES):
        anchors = shard["anchor"].to_numpy()
        last_anchor_start = int(np.searchsorted(anchors, anchors[-1]))
        if last_anchor_start:
            yield pa.concat_batches([*buffered, shard[:last_anchor_start]])
            buffered = []
        buffered.append(shard[last_anchor_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _merge_group(window: int, group: pa.RecordBatch) -> Columns:
    shares_anchor = mark_duplicate_runs(mark_run_starts(group["anchor"].to_numpy()))
    position_order = np.lexsort(
        [group[name].to_numpy() for name in ("start", "text_hash", "rank")]
    )
    group = group.take(position_order)
    data, offsets = to_byte_buffers(group["bytes"])
    lengths = np.diff(offsets)

    # Distribute each anchor's segments round-robin across shards so the merge resolves their ties.
    candidate_rows = np.argsort(position_order)[shares_anchor]
    shards = []
    for shard_index in range(SHARDS_PER_MERGE):
        shard_rows = candidate_rows[shard_index::SHARDS_PER_MERGE]
        positions = concat_ranges(offsets[shard_rows], lengths[shard_rows])
        shards.append(
            burrows_wheeler.transform_shard(
                data[positions], lengths_to_offsets(lengths[shard_rows]), positions
            )
        )
    merged = burrows_wheeler.merge(shards, window)

    is_first = np.zeros(len(data), bool)
    is_first[concat_ranges(offsets[:-1], lengths - window + 1)] = True
    is_first[merged.labels[merged.common >= window]] = False
    is_first[
        np.minimum.reduceat(merged.labels[merged.repeated], merged.interval_starts)
    ] = True
    starts, ends = _find_true_runs(is_first)
    rows = find_parent_indices(offsets, starts)
    doc_offsets = group["start"].to_numpy()[rows] + starts - offsets[rows]
    return (
        group["rank"].take(rows),
        group["text_hash"].take(rows),
        doc_offsets,
        ends - starts,
    )


def _split_into_segments(
    texts: pa.Array, window: int, anchor: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's text index, start offset in that text, window count and anchor.

    A segment ends when its anchor slides out of the window, even if an identical anchor follows, so
    a segment never contains duplicate windows.
    """
    data, offsets = to_byte_buffers(texts)
    anchors = np.empty(max(len(data) - window + 1, 0), np.int64)
    is_boundary = np.zeros(len(data) + 1, bool)
    for start in range(0, len(anchors), BLOCK_BYTES):
        hashes = _hash_substrings(
            data[start : start + BLOCK_BYTES + window - 1], anchor
        )
        minimizers = _sliding_minimum(hashes, window - anchor + 1)
        anchors[start : start + len(minimizers)] = minimizers
        is_boundary[start + 1 : start + len(minimizers) + 1] = (
            minimizers == hashes[: len(minimizers)]
        )
    is_boundary[: len(anchors)] |= mark_run_starts(anchors)
    window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary[offsets] = is_boundary[window_ends] = True

    boundaries = np.flatnonzero(is_boundary)
    rows = find_parent_indices(offsets, boundaries[:-1])
    in_bounds = boundaries[:-1] < window_ends[rows]
    rows = rows[in_bounds]
    starts = boundaries[:-1][in_bounds]
    return rows, starts - offsets[rows], np.diff(boundaries)[in_bounds], anchors[starts]


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by combining the hashes of 8-byte substrings."""
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * GOLDEN_GAMMA
    covered = 8
    while covered < length:
        step = min(covered, length - covered)
        hashes ^= hashes >> np.uint64(29)
        hashes = hashes[:-step] * GOLDEN_GAMMA + hashes[step:]
        covered = covered + step
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_candidate_segments(
    window: int, shard: pa.RecordBatch
) -> Iterator[Columns]:
    segments = flatten_record_lists(shard["suspects"], "start", "windows", "anchor")
    return _extract_segment_bytes(
        window, shard, np.zeros(len(shard), np.int64), segments
    )


def _resegment_shard(
    window: int, anchor: int, shard: pa.RecordBatch
) -> Iterator[Columns]:
    segments = _split_into_segments(shard["bytes"], window, anchor)
    return _extract_segment_bytes(window, shard, shard["start"].to_numpy(), segments)


def _extract_segment_bytes(
    window: int,
    shard: pa.RecordBatch,
    base_offsets: np.ndarray,
    segments: tuple[np.ndarray, ...],
) -> Iterator[Columns]:
    """Extract segment bytes from texts that start at ``base_offsets`` within their documents."""
    data, offsets = to_byte_buffers(shard["bytes"])
    for chunk in slice_by_weight(segments[2] + window - 1, SHARD_BYTES):
        rows, starts, window_counts, anchors = (column[chunk] for column in segments)
        lengths = window_counts + window - 1
        segment_bytes = build_binary_array(
            data[concat_ranges(offsets[rows] + starts, lengths)],
            lengths_to_offsets(lengths),
        )
        document_key = shard["rank"].take(rows), shard["text_hash"].take(rows)
        yield *document_key, base_offsets[rows] + starts, anchors, segment_bytes


def _remove_duplicate_spans(window: int, shard: pa.RecordBatch) -> Iterator[Columns]:
    data, offsets = to_byte_buffers(shard["bytes"])
    is_duplicate = np.zeros(len(data), bool)
    for runs, flag in (shard["suspects"], True), (shard["firsts"], False):
        rows, starts, window_counts = flatten_record_lists(runs, "start", "windows")
        is_duplicate[concat_ranges(offsets[rows] + starts, window_counts)] = flag
    starts, ends = _find_true_runs(is_duplicate)

    # Shift each text by its row index so that spans from adjacent texts are not merged.
    rows = find_parent_indices(offsets, starts)
    shifted_offsets = offsets + np.arange(len(offsets))
    starts, ends = merge_ranges(starts + rows, ends + window - 1 + rows)
    rows = find_parent_indices(shifted_offsets, starts)
    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(starts - rows, ends - starts)] = False
    removed_before = lengths_to_offsets(ends - starts)[
        np.searchsorted(rows, np.arange(len(offsets)))
    ]
    spans = build_record_lists(
        len(shard),
        rows,
        start=starts - shifted_offsets[rows],
        end=ends - shifted_offsets[rows],
    )
    yield shard["doc_id"], np.diff(offsets), spans, build_binary_array(
        data[keep_mask], offsets - removed_before
    )


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]
