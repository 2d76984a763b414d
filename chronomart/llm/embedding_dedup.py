"""Near-duplicate detection for embeddings, using one HNSW index per shard.

Distinct vectors are hash-partitioned into shards, so neither duplicates nor dense regions cause
skew. Each shard is indexed once. For every pair of shards, each index is then queried with the
other shard's vectors, after a recall audit sets its beam width. Each shard pair emits edge counts
and spanning forests rather than all matching pairs.

Every vector queries every shard, so the cost scales with vectors times shards. Make shards as large
as executor memory allows.
"""

from collections.abc import Iterator
from functools import partial
from io import BytesIO
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    xxhash64,
)

from chronomart.llm.components import find_components, union_find, with_component_id
from chronomart.llm.shards import arrow_schema, to_record_batch, checkpoint_rows
from chronomart.llm.vector_index import ShardIndex
from chronomart.operators.salting import (
    GROUP_SIZE_COLUMN,
    group_size_agg,
    salted_join_groups,
)
from chronomart.session import default_task_count

COSINE_THRESHOLD = 0.9
MIN_RECALL = 0.99

# Number of vector elements per shard. A task needs about 60 bytes per element.
SHARD_VALUES = 4_000_000
MIN_SHARDS = 4

# Memory overhead of a vector's graph edges, expressed as extra vector elements.
_LINK_VALUES = 16

_SEARCH_RESULT_SCHEMA = "number long, vec_id long, root long, links long, recall double"


def group_similar_vectors(
    embeddings: DataFrame,
    cosine: float = COSINE_THRESHOLD,
    least_recall: float = MIN_RECALL,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Cluster ``embeddings`` (``vec_id``, ``embedding``) by similarity of at least ``cosine``.

    Returns for each row ``vec_id``, ``n_links`` (the number of other rows it matches directly),
    ``component_id`` (the smallest reachable id), ``kept``, and ``audited_recall`` (the lowest
    recall measured for its query block). Matches are verified in double precision, so none is below
    ``cosine``.

    Null, empty and zero vectors, those with null or non-finite elements, and rows with a null id
    match nothing and are kept. Vectors of different dimensions never match. Rows that share an id
    are compared separately but always belong to the same component.
    """
    if not 0 < cosine < 1:
        raise ValueError("the cosine threshold must lie strictly between 0 and 1")
    vectors = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    is_valid = coalesce(is_valid, lit(False))

    by_vector = vectors.filter(is_valid).groupBy("vector")
    distinct_vectors = by_vector.agg(
        F.min("vec_id").alias("original"), group_size_agg()
    )
    # Checkpoint immediately so the generated ids stay stable if a downstream task is retried.
    distinct_vectors = checkpoint_rows(
        distinct_vectors.withColumn("number", monotonically_increasing_id())
    )
    matches = checkpoint_rows(
        _search_shard_pairs(
            _build_shard_indexes(distinct_vectors, cosine, shard_values),
            cosine,
            least_recall,
        )
    )

    id_mapping = checkpoint_rows(
        salted_join_groups(vectors.filter(is_valid), distinct_vectors, "vector").drop(
            "vector"
        )
    )
    edges = id_mapping.select("vec_id", "original").union(
        matches.select("vec_id", "root")
    )
    vector_stats = matches.groupBy("number").agg(
        (F.sum("links") - 1).alias("n_links"), F.min("recall").alias("audited_recall")
    )
    valid_stats = id_mapping.join(vector_stats, "number").select(
        "vec_id", "n_links", "audited_recall"
    )
    all_stats = valid_stats.union(
        vectors.filter(~is_valid).select("vec_id", lit(0), lit(None))
    )
    is_representative = col("vec_id").eqNullSafe(col("component_id"))
    return with_component_id(all_stats, find_components(edges), "vec_id").select(
        "vec_id",
        "n_links",
        "component_id",
        is_representative.alias("kept"),
        "audited_recall",
    )


def _build_shard_indexes(
    distinct_vectors: DataFrame, cosine: float, shard_values: int
) -> DataFrame:
    """Return one row per ``width`` and ``shard``, with serialised ``contents`` and ``graph``."""
    with_width = distinct_vectors.withColumn("width", size("vector"))
    required_shards = ceil(count("*") * (col("width") + _LINK_VALUES) / shard_values)
    n_shards = greatest(required_shards, lit(MIN_SHARDS))
    shard_counts = checkpoint_rows(
        with_width.groupBy("width").agg(n_shards.alias("shards"))
    )
    sharded = with_width.join(shard_counts, "width").withColumn(
        "lot", xxhash64("vector")
    )
    sharded = sharded.withColumn("shard", pmod("lot", "shards"))
    # Over-partition so that two shards are unlikely to hash to the same partition.
    n_partitions = 4 * (shard_counts.agg(F.sum("shards")).first()[0] or 1)
    return checkpoint_rows(
        sharded.repartition(n_partitions, "width", "shard")
        .groupBy("width", "shard")
        .applyInArrow(
            lambda shard: _index_shard(cosine, shard),
            "width int, shard long, shards long, contents binary, graph binary",
        )
    )


def _search_shard_pairs(
    shards: DataFrame, cosine: float, least_recall: float
) -> DataFrame:
    """Search every pair of shards, including self-pairs, replicating each shard once per pair."""
    schema = arrow_schema(_SEARCH_RESULT_SCHEMA)
    query = partial(_query_shard, cosine, least_recall, schema)

    def search_pair(shard_pair: pa.Table) -> pa.Table:
        shard_rows = [shard_pair.slice(row, 1) for row in range(len(shard_pair))]
        # An empty shard has no row, so skip pairs that are missing one side.
        if not shard_rows[0]["other"].equals(shard_rows[-1]["shard"]):
            return schema.empty_table()
        return pa.Table.from_batches(
            chain.from_iterable(map(query, shard_rows, shard_rows[::-1])), schema
        )

    pair_keys = {"low": least("shard", "other"), "high": greatest("shard", "other")}
    return (
        shards.withColumn("other", explode(sequence(lit(0), col("shards") - 1)))
        .withColumns(pair_keys)
        .repartition(4 * default_task_count(shards.sparkSession), "width", *pair_keys)
        .groupBy("width", *pair_keys)
        .applyInArrow(search_pair, _SEARCH_RESULT_SCHEMA)
    )


def _index_shard(cosine: float, shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("lot")
    vectors = (
        shard["vector"].combine_chunks().flatten().to_numpy().reshape(len(shard), -1)
    )
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    index = ShardIndex.build(vectors, cosine)
    metadata = (
        shard[name].to_numpy() for name in ("number", "original", GROUP_SIZE_COLUMN)
    )
    return (
        shard.select(["width", "shard", "shards"])[:1]
        .append_column(
            "contents", _serialise_arrays(*metadata, _downcast_if_lossless(vectors))
        )
        .append_column(
            "graph", _serialise_arrays(index.centres, index.balls, *index.layers)
        )
    )


def _query_shard(
    cosine: float,
    least_recall: float,
    schema: pa.Schema,
    shard: pa.Table,
    block: pa.Table,
) -> Iterator[pa.RecordBatch]:
    """Yield each matched query's edge count (including self-matches), then each linked id's root."""
    _, ids, group_sizes, vectors = _deserialise_arrays(shard["contents"])
    query_numbers, query_ids, _, queries = _deserialise_arrays(block["contents"])
    vectors = np.asarray(vectors, np.float64)
    queries = np.asarray(queries, np.float64)
    centres, balls, *layers = _deserialise_arrays(shard["graph"])
    index = ShardIndex(vectors, cosine, centres, balls, layers)
    beam_width, recall = index.audited_beam(queries, least_recall)

    # A shard's own vectors are known to match their assigned balls, even if the search misses them.
    edge_counts = np.zeros(len(queries), np.int64)
    own_centres = np.full(len(queries), -1)
    nodes = roots = np.empty(0, np.int64)
    if shard["shard"].equals(block["shard"]):
        edge_counts = np.bincount(balls, group_sizes).astype(np.int64)[balls]
        own_centres = centres[balls]
        nodes, roots = ids, ids[own_centres]
    for rows, neighbours, weights in index.links(queries, beam_width, group_sizes):
        np.add.at(edge_counts, rows, weights * (neighbours != own_centres[rows]))
        nodes, roots = union_find(
            np.r_[nodes, query_ids[rows]], np.r_[roots, ids[neighbours]]
        )

    matched_rows = np.flatnonzero(edge_counts)
    nulls = pa.nulls(len(matched_rows))
    recalls = np.full(len(matched_rows), recall)
    yield to_record_batch(
        [query_numbers[matched_rows], nulls, nulls, edge_counts[matched_rows], recalls],
        schema,
    )
    nulls = pa.nulls(len(nodes))
    yield to_record_batch([nulls, nodes, roots, nulls, nulls], schema).filter(
        nodes != roots
    )


def _downcast_if_lossless(vectors: np.ndarray) -> np.ndarray:
    """Cast the vectors to float32 if no precision is lost."""
    downcast = vectors.astype(np.float32)
    return downcast if np.array_equal(downcast, vectors) else vectors


def _serialise_arrays(*arrays: np.ndarray) -> pa.Array:
    np.savez(buffer := BytesIO(), *arrays)
    return pa.array([buffer.getvalue()])


def _deserialise_arrays(payload: pa.ChunkedArray) -> list[np.ndarray]:
    return list(np.load(BytesIO(payload[0].as_py())).values())
