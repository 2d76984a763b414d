import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chronomart.llm import queries
from chronomart.llm.decontamination import (
    find_contamination,
    get_longest_matches,
    remove_contaminated,
)
from chronomart.llm.suffixes import build_suffix_array
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_corpus,
    reference_tokenize,
    generate_random_text,
    read_stored_rows,
)


def brute_force_contamination(docs, items, window):
    """Yield (doc_id, word count, contaminated word count, matched item IDs) for each document."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            ngram_index[tuple(words[start : start + window])].add(str(item_id))
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, text in docs:
        words = reference_tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(matched_item_ids)
        )


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


@given(st.lists(st.lists(st.integers(1, 3), max_size=12), max_size=6))
def test_suffix_arrays_are_sorted(strings):
    symbols = [symbol for string in strings for symbol in [*string, 0]]
    expected = sorted(
        range(len(symbols)), key=lambda start: symbols[start : symbols.index(0, start)]
    )
    assert build_suffix_array(np.array(symbols, int)).tolist() == expected


@pytest.mark.parametrize("block_bytes", [10**6, 400])
def test_contamination_matches_brute_force(spark, block_bytes):
    rng = random.Random(1)
    docs = [
        (n, generate_random_text(rng, rng.randrange(60), 4)) for n in range(60)
    ] + EDGE_CASE_ROWS
    docs.append((70, "w0 " * 50_000))
    items = [(n, generate_random_text(rng, rng.randrange(3, 14), 4)) for n in range(20)]
    items += [
        (20, None),
        (21, "..."),
        (22, "SAME, row"),
        (22, "東京"),
        (23, "w0 " * 9),
        items[0],
    ]
    contamination_df = find_contamination(
        create_corpus(spark, docs), benchmark(spark, items), 5, block_bytes
    )
    assert to_multiset(
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            tuple(sorted({m.item_id for m in row.matches})),
        )
        for row in contamination_df.collect()
    ) == to_multiset(brute_force_contamination(docs, items, 5))


def test_matches_are_maximal_and_do_not_cross_document_boundaries(spark):
    docs = create_corpus(spark, [(1, "x B c d e x b c d"), (2, "x a b"), (3, "c d x")])
    contamination_df = find_contamination(
        docs.coalesce(1), benchmark(spark, [(7, "a b c d e f")]), window=3
    )
    assert {
        row.doc_id: [tuple(m) for m in row.matches]
        for row in contamination_df.collect()
    } == {
        1: [(1, 4, "7", 1), (6, 3, "7", 1)],
        2: [],
        3: [],
    }
    assert to_multiset(get_longest_matches(contamination_df)) == to_multiset(
        [("7", 4, 1, 1, 1, 2)]
    )


def test_remove_contaminated_preserves_clean_rows(spark):
    docs = create_corpus(spark, [(1, "it is the answer"), *EDGE_CASE_ROWS])
    clean_df = remove_contaminated(docs, benchmark(spark, [(None, "The answer")]))
    assert clean_df.columns == docs.columns
    assert to_multiset(clean_df) == to_multiset(create_corpus(spark, EDGE_CASE_ROWS))


def test_handles_empty_inputs(spark):
    docs = create_corpus(spark, EDGE_CASE_ROWS)
    assert to_multiset(remove_contaminated(docs, benchmark(spark, []))) == to_multiset(
        docs
    )
    assert (
        find_contamination(
            create_corpus(spark, []), benchmark(spark, [(1, "a")])
        ).count()
        == 0
    )


def test_job_matches_brute_force(spark, medium_tables):
    docs, items = (
        read_stored_rows(spark, medium_tables, name)
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force_contamination(
            docs, items, 10
        )
    ]
    assert any(row[-1] for row in expected)
    report_df = queries.benchmark_contamination(spark, medium_tables)
    assert to_multiset(report_df.drop("longest_match")) == to_multiset(expected)
