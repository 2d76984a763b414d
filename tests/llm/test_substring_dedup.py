import random
import re
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chronomart.llm import burrows_wheeler, queries
from chronomart.llm.arrays import lengths_to_offsets
from chronomart.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_corpus,
    generate_random_text,
    read_stored_rows,
)


def brute_force_dedup(docs, window):
    """Yield (doc_id, size in bytes, removed spans, retained bytes) for each document."""
    seen = set()
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def collect_results(deduplicated_df):
    return to_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in deduplicated_df.collect()
    )


@given(
    st.lists(st.lists(st.text("ab", max_size=9), max_size=3), min_size=1, max_size=3)
)
def test_bwt_merge_computes_common_prefixes_and_intervals(shards):
    depth, suffixes, transforms = 3, [], []
    for strings in shards:
        data = np.frombuffer("".join(strings).encode(), np.uint8)
        labels = len(suffixes) + np.arange(len(data))
        offsets = lengths_to_offsets([len(string) for string in strings])
        transforms.append(burrows_wheeler.transform_shard(data, offsets, labels))
        suffixes += [
            string[start : start + depth]
            for string in strings
            for start in range(len(string))
        ]
    merged = burrows_wheeler.merge(transforms, depth)

    for label, lcp_length in zip(merged.labels, merged.common):
        other_suffixes = suffixes[:label] + suffixes[label + 1 :] if label >= 0 else []
        assert lcp_length == max(
            (len(commonprefix([suffixes[label], s])) for s in other_suffixes), default=0
        )
    intervals = np.split(merged.labels[merged.repeated], merged.interval_starts)[1:]
    repeats = sorted({s for s in suffixes if len(s) == depth and suffixes.count(s) > 1})
    actual = [[suffixes[label] for label in interval] for interval in intervals]
    assert actual == [[suffix] * suffixes.count(suffix) for suffix in repeats]


@pytest.mark.parametrize("window, crowded_segments", [(100, 10_000), (24, 2)])
def test_deduplication_matches_brute_force(spark, window, crowded_segments):
    rng = random.Random(2)
    parts = [
        generate_random_text(rng, rng.randrange(2, 40), 50).replace("w1", "é")
        for _ in range(12)
    ]
    texts = [
        " ".join(rng.choices(parts, k=rng.randrange(5))) + generate_random_text(rng, 3)
        for _ in range(80)
    ]
    texts += [texts[5]] * 30 + [
        None,
        "",
        "a" * 700,
        "xyz" * 300,
        "b" * window,
        "b" * window,
    ]
    texts += ["c" * (window - 1)] * 2 + [generate_random_text(rng, 30_000) * 2]
    docs = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    deduplicated_df = remove_duplicate_substrings(
        create_corpus(spark, docs), window, crowded_segments
    )
    assert collect_results(deduplicated_df) == to_multiset(
        brute_force_dedup(docs, window)
    )


def test_removes_frequent_passage_with_salted_anchors(spark, hot):
    rng = random.Random(4)
    passage = generate_random_text(rng, 40)
    docs = [
        (
            n,
            f"{generate_random_text(rng, 5)} {passage * bool(n % 4)} {generate_random_text(rng, 5)}",
        )
        for n in range(120)
    ]
    assert collect_results(
        remove_duplicate_substrings(create_corpus(spark, docs))
    ) == to_multiset(brute_force_dedup(docs, 100))


def test_handles_edge_case_rows(spark):
    text = generate_random_text(random.Random(3), 40)
    size, text_bytes = len(text), text.encode()
    rows = [(1, text), (1, text), (None, text), *EDGE_CASE_ROWS]
    unchanged = [
        (n, len((t or "").encode()), (), (t or "").encode()) for n, t in EDGE_CASE_ROWS
    ]
    assert collect_results(
        remove_duplicate_substrings(create_corpus(spark, rows))
    ) == to_multiset(
        [
            (1, size, (), text_bytes),
            (1, size, (), text_bytes),
            (None, size, ((0, size),), b""),
            *unchanged,
        ]
    )


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(create_corpus(spark, [])).count() == 0


def test_job_matches_brute_force(spark, medium_tables):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_dedup(
            read_stored_rows(spark, medium_tables), 100
        )
    ]
    assert to_multiset(queries.repeated_passages(spark, medium_tables)) == to_multiset(
        expected
    )
