import numpy as np
import pytest

from chronomart.llm import queries
from chronomart.llm.embedding_dedup import group_similar_vectors
from chronomart.llm.vector_index import INITIAL_BEAM_WIDTH, ShardIndex
from tests.llm.support import to_multiset, build_component_lookup, read_stored_rows


def cosine_similarity_matrix(left, right):
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def brute_force_dedup(vectors):
    adjacency = cosine_similarity_matrix(vectors, vectors) >= 0.9
    find_root = build_component_lookup(np.argwhere(adjacency).tolist())
    return [
        (n, int(adjacency[n].sum()) - 1, find_root(n), find_root(n) == n)
        for n in range(len(vectors))
    ]


def make_clustered_vectors(rng, count, width=24):
    """Generate random vectors, clusters near the threshold, and a dense cluster with exact duplicates."""
    random_vectors = rng.standard_normal((count // 3, width))
    noise = rng.standard_normal((2, count // 3, width))
    loose_clusters = (
        random_vectors[rng.integers(count // 30, size=count // 3)] + 0.35 * noise[0]
    )
    dense_cluster = random_vectors[0] + noise[1] * rng.choice(
        [0, 0.02, 0.2], (count // 3, 1)
    )
    return rng.permutation(np.vstack([random_vectors, loose_clusters, dense_cluster]))


def table(spark, rows):
    schema = "vec_id long, embedding array<double>, vector string, kept string"
    return spark.createDataFrame([(*row, "extra", "extra") for row in rows], schema)


@pytest.mark.parametrize(
    ("shard_values", "kind"), [(10**6, "f8"), (6000, "f8"), (6000, "f4")]
)
def test_grouping_has_high_recall_and_no_false_positives(spark, shard_values, kind):
    vectors = (
        make_clustered_vectors(np.random.default_rng(1), 900).astype(kind).astype(float)
    )
    embeddings_df = table(spark, enumerate(vectors.tolist()))
    expected = np.array(brute_force_dedup(vectors))
    actual = np.array(
        sorted(
            to_multiset(
                group_similar_vectors(embeddings_df, shard_values=shard_values)
            ).elements()
        )
    )
    assert (actual[:, 1] <= expected[:, 1]).all()
    assert (actual[:, :4] == expected).all(axis=1).mean() >= 0.99
    assert actual[:, 4].min() >= 0.99


def test_graph_search_finds_neighbours_with_narrow_beam():
    vectors = make_clustered_vectors(np.random.default_rng(2), 6000, width=48)
    shard = vectors[:4500]
    query_vectors = vectors[4500:]
    index = ShardIndex.build(shard, 0.9)
    beam_width, _ = index.audited_beam(query_vectors, 0.99)
    actual = np.zeros(len(query_vectors), int)
    for query_indices, _, weights in index.links(
        query_vectors, beam_width, np.ones(len(shard), int)
    ):
        np.add.at(actual, query_indices, weights)
    expected = (cosine_similarity_matrix(query_vectors, shard) >= 0.9).sum(axis=1)
    assert beam_width < len(index.centres) / 10 and len(index.layers) == 3
    assert (actual <= expected).all() and (actual == expected).mean() >= 0.98


def test_failed_recall_audit_increases_beam_width():
    vectors = np.random.default_rng(3).standard_normal((1000, 32))
    index = ShardIndex.build(vectors, 0.9)
    index.layers = [layer[:, :3] for layer in index.layers]
    beam_width, recall = index.audited_beam(vectors, 0.99)
    assert beam_width > INITIAL_BEAM_WIDTH and recall >= 0.99


def test_skewed_duplicate_vectors_are_counted_with_salting(spark, hot):
    vectors = np.array([[1.0, 0.0], [1.0, -0.0]] * 50 + [[1.0, 0.1], [0.0, 1.0]])
    grouped_df = group_similar_vectors(table(spark, enumerate(vectors.tolist())))
    assert to_multiset(grouped_df.drop("audited_recall")) == to_multiset(
        brute_force_dedup(vectors)
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    rows = [*enumerate(invalid_vectors), (None, [1.0, 0.0])]
    rows += [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (22, [1e-300, -0.0]),
    ]
    rows += [(23, [1.0, 0.0, 0.0]), (24, [-1.0, 0.0]), (25, [2.0]), (26, [3.0])]
    assert to_multiset(
        group_similar_vectors(table(spark, rows)).drop("audited_recall")
    ) == to_multiset(
        [(n, 0, n, True) for n in [*range(12), None, 23, 24]]
        + [(n, 3, 20, n == 20) for n in (20, 20, 21, 22)]
        + [(25, 1, 25, True), (26, 1, 25, False)]
    )


def test_threshold_comparison_uses_double_precision(spark):
    above, below = 0.9 + 1e-12, 0.9 - 1e-12
    vectors = [
        [1.0, 0.0],
        [above, (1 - above**2) ** 0.5],
        [below, -((1 - below**2) ** 0.5)],
    ]
    grouped_df = group_similar_vectors(table(spark, enumerate(vectors))).drop(
        "audited_recall"
    )
    assert to_multiset(grouped_df) == to_multiset(
        [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)]
    )


def test_handles_empty_input(spark):
    assert group_similar_vectors(table(spark, [])).count() == 0


def test_job_matches_brute_force(spark, medium_tables):
    vectors = np.array(
        [row[1] for row in sorted(read_stored_rows(spark, medium_tables, "embeddings"))]
    )
    grouped_df = queries.near_vectors(spark, medium_tables)
    assert to_multiset(grouped_df.drop("audited_recall")) == to_multiset(
        brute_force_dedup(vectors)
    )
