"""Find connected components of ids with union-find."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode

from chronomart.llm.shards import checkpoint_rows, checkpoint_with_count
from chronomart.operators.graphs import connected_components

EDGES_PER_TASK = 1_000_000


def union_find(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's component.

    Each round unions all edges at once, attaching larger roots to smaller ones, and then applies
    full path compression.
    """
    nodes, endpoints = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def find_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` of an edge list to its ``component`` (smallest connected id).

    Each task reduces a bounded partition of the edges to a forest. Multiple forests are merged by
    distributed star contraction. The result is itself an edge list.
    """
    pairs = edges.toDF("source", "target").filter(col("source") != col("target"))
    pairs, n_edges = checkpoint_with_count(pairs)

    def build_forest(batches):
        if batches := list(batches):
            columns = pa.Table.from_batches(batches).columns
            nodes, roots = union_find(
                *(column.to_numpy().astype(np.int64) for column in columns)
            )
            yield pa.record_batch({"source": nodes, "target": roots}).filter(
                nodes != roots
            )

    n_partitions = max(ceil(n_edges / edges_per_task), 1)
    forests = checkpoint_rows(
        pairs.repartition(n_partitions).mapInArrow(
            build_forest, "source long, target long"
        )
    )
    if n_partitions == 1:
        return forests.toDF("node", "component")
    nodes = forests.select(explode(array("source", "target")).alias("node")).distinct()
    return checkpoint_rows(
        connected_components(nodes, forests).filter(col("node") != col("component"))
    )


def with_component_id(
    df: DataFrame, components: DataFrame, id_column: str
) -> DataFrame:
    """Add ``component_id`` from the result of ``find_components``, defaulting to the row's id."""
    joined = df.join(components.toDF(id_column, "component_id"), id_column, "left")
    return joined.withColumn("component_id", coalesce("component_id", id_column))
