import random
import re
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pytest

from chronomart.llm import near_dedup, queries
from chronomart.llm.arrays import GOLDEN_GAMMA, mix64
from chronomart.llm.components import find_components
from chronomart.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from chronomart.llm.superminhash import (
    ShingleSets,
    build_shingle_sets,
    compute_signatures,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_corpus,
    lower_ascii,
    generate_random_text,
    build_component_lookup,
    read_stored_rows,
)


def get_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_dedup(docs):
    shingle_sets = [get_shingles(text) for _, text in docs]
    eligible_docs = [
        (n, shingles)
        for (n, _), shingles in zip(docs, shingle_sets)
        if shingles and n is not None
    ]
    find_root = build_component_lookup(
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(eligible_docs, 2)
        if 100 * (intersection_size := len(a & b))
        >= 75 * (len(a) + len(b) - intersection_size)
    )
    return [
        (n, len(shingles), find_root(n), find_root(n) == n)
        for (n, _), shingles in zip(docs, shingle_sets)
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"e{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def hard_rows():
    """Build clusters, edit chains and shared passages with many pairs above and below the Jaccard threshold."""
    rng = random.Random(5)
    base = generate_random_text(rng, 120)
    passage = generate_random_text(rng, 70)
    edit_chain = [generate_random_text(rng, 100)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = edit_chain + [
        apply_random_edits(rng, base, rng.randrange(1, 6)) for _ in range(120)
    ]
    texts += [
        f"{passage} {generate_random_text(rng, rng.randrange(5, 45))}"
        for _ in range(150)
    ]
    parts = [generate_random_text(rng, 25) for _ in range(9)]
    texts += [
        " ".join(sorted(rng.sample(parts, rng.randrange(3, 7)))) for _ in range(60)
    ]
    texts += [base.upper()] * 40 + [
        "a b",
        "A\tB",
        "a b c",
        "1 2 3 4 5 6 7",
        "1 2 3 4 5 6 7 8",
    ]
    texts += [
        long_text := generate_random_text(rng, 40_000),
        apply_random_edits(rng, long_text, 50),
    ]
    return [
        *zip(rng.sample(range(-100, 800), len(texts)), texts),
        *EDGE_CASE_ROWS,
        (None, base),
    ]


def test_groups_match_brute_force(spark, hard_rows, either_plan):
    assert to_multiset(
        group_near_duplicates(create_corpus(spark, hard_rows))
    ) == to_multiset(brute_force_dedup(hard_rows))


def test_grouping_variants_without_original_skips_most_pair_verifications(
    spark, monkeypatch
):
    rng = random.Random(14)
    verify_pairs = near_dedup._verified
    pair_counts = []
    original = generate_random_text(rng, 100)
    rows = [(doc_id, apply_random_edits(rng, original, 2)) for doc_id in range(1000)]

    def count_and_verify(texts, similarity, pairs):
        pair_counts.append(pairs.count())
        return verify_pairs(texts, similarity, pairs)

    monkeypatch.setattr(near_dedup, "_verified", count_and_verify)
    assert to_multiset(
        group_near_duplicates(create_corpus(spark, rows))
    ) == to_multiset(brute_force_dedup(rows))
    assert sum(pair_counts) < comb(len(rows), 2) / 2


def test_keeps_one_document_per_group(spark):
    docs = create_corpus(spark, [*EDGE_CASE_ROWS, (950, "TWO  texts"), (951, "?!")])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        create_corpus(spark, EDGE_CASE_ROWS)
    )


def test_handles_empty_input(spark):
    assert group_near_duplicates(create_corpus(spark, [])).count() == 0


def test_job_matches_brute_force(spark, medium_tables):
    expected = brute_force_dedup(read_stored_rows(spark, medium_tables))
    assert to_multiset(queries.near_duplicates(spark, medium_tables)) == to_multiset(
        expected
    )


def test_perfect_hashes_are_consistent_and_collision_free():
    # At this vocabulary size, packing a five-word shingle into 64 bits would shift out the first word.
    vocabulary = " ".join(f"w{word_id}" for word_id in range(2**16 - 1))
    texts = [
        vocabulary,
        "w9 w1 w2 w3 w4",
        "W0 w1 w2 w3 w4 w5",
        "w0 w1",
        "w0\tw1",
        "w0",
        "",
        None,
    ]
    shingle_sets = build_shingle_sets(pa.array(texts), 5, perfect=True)
    expected = [get_shingles(text) for text in texts]
    assert shingle_sets.sizes.tolist() == [len(shingles) for shingles in expected]
    for i, j in combinations(range(len(texts)), 2):
        assert len(np.intersect1d(shingle_sets[i], shingle_sets[j])) == len(
            expected[i] & expected[j]
        )


def test_early_stopping_signatures_match_full_permutations():
    rng, n_slots = random.Random(6), 16
    shingle_sets = build_shingle_sets(
        pa.array([generate_random_text(rng, n_words) for n_words in (1, 8, 40, 300)]), 5
    )
    for doc_index, signature in enumerate(compute_signatures(shingle_sets, n_slots)):
        candidates = []
        for shingle_hash in shingle_sets[doc_index]:
            draws = mix64(
                shingle_hash + GOLDEN_GAMMA * np.arange(1, n_slots + 1, dtype=np.uint64)
            ).tolist()
            permutation = list(range(n_slots))
            for rank, draw in enumerate(draws):
                swap_index = rank + (draw % 2**24 * (n_slots - rank) >> 24)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                candidates.append((permutation[rank], (rank << 40) + (draw >> 24)))
        assert signature.tolist() == [
            min(v for s, v in candidates if s == slot) for slot in range(n_slots)
        ]


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    hashes = np.random.default_rng(7).integers(2**63, size=(400, 80), dtype=np.uint64)
    left_signatures, right_signatures = (
        compute_signatures(ShingleSets(subset.ravel(), np.arange(401) * 60), 128)
        for subset in (hashes[:, :60], hashes[:, 20:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.25 / 128


@pytest.mark.parametrize("links_per_task", [10**6, 50])
def test_union_find_merges_components_across_tasks(spark, links_per_task):
    rng = random.Random(8)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)]
    find_root = build_component_lookup(edges)
    edges_df = spark.createDataFrame(edges, "a long, b long")
    expected = [
        (node, find_root(node)) for node in range(200) if find_root(node) != node
    ]
    assert to_multiset(find_components(edges_df, links_per_task)) == to_multiset(
        expected
    )
