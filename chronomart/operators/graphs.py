"""Iterative graph algorithms on edge lists with ``source`` and ``target`` columns.

Each iteration is materialized to shared storage, so lineage stays short and a lost executor costs
one iteration. The algorithms run until convergence, with no iteration limit.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from chronomart import limits
from chronomart.functions.ordering import all_not_null
from chronomart.operators.salting import Salting
from chronomart.sources.scratch import materialize, materialize_with_metrics

ENDPOINT_COLUMNS = ("source", "target")

# A probability has converged when doubling the walk length adds at most this fraction to it.
CONVERGENCE_TOLERANCE = 1e-13


def shortest_path_lengths(edges_df: DataFrame) -> DataFrame:
    """Compute the minimum ``steps`` from each ``source`` to each reachable ``target`` using BFS."""
    edges_df = materialize(
        edges_df.filter(all_not_null(*ENDPOINT_COLUMNS))
        .select(*ENDPOINT_COLUMNS)
        .distinct()
    )
    next_hops_df = edges_df.toDF("via", "target")
    frontier_df = edges_df
    visited_df = edges_df.withColumn("steps", lit(1))
    for depth in count(2):
        candidates_df = (
            frontier_df.toDF("source", "via")
            .join(next_hops_df, "via")
            .drop("via")
            .distinct()
        )
        unvisited_df = candidates_df.join(visited_df, ["source", "target"], "left_anti")
        frontier_df, metrics = materialize_with_metrics(unvisited_df)
        if not metrics["rows"]:
            return visited_df
        visited_df = visited_df.unionByName(frontier_df.withColumn("steps", lit(depth)))


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Label each integer ``node`` with its ``component``: the smallest node ID connected to it.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, long chains shrink geometrically, and
    a node's neighbors are aggregated, never collected. Joins on high-degree nodes are salted.
    """
    high, low = col("high"), col("low")
    endpoint_sum = F.sum(high.cast("decimal(38,0)") + low)

    def build_salting(graph_df: DataFrame, edge_count: int) -> Salting:
        if edge_count <= limits.HOT_KEY_ROWS.of(graph_df.sparkSession):
            return Salting()
        endpoints_df = graph_df.select(explode(array(high, low)).alias("node"))
        return Salting.of(endpoints_df.groupBy("node").count())

    def with_min_neighbor(
        graph_df: DataFrame, join_key: str, salting: Salting
    ) -> DataFrame:
        min_neighbors_df = (
            graph_df.groupBy("high").agg(F.min("low")).toDF(join_key, "least")
        )
        return salting.join(graph_df, min_neighbors_df, join_key, "left")

    oriented_df = edges_df.select(
        greatest(*ENDPOINT_COLUMNS).alias("high"), least(*ENDPOINT_COLUMNS).alias("low")
    )
    graph_df, metrics = materialize_with_metrics(
        oriented_df.filter(high != low).distinct(), weight=endpoint_sum
    )
    previous_metrics = None
    # Each step only merges edges or lowers their endpoint IDs, so an unchanged edge count and
    # endpoint sum imply convergence.
    while metrics != previous_metrics:
        salting = build_salting(graph_df, metrics["rows"])
        large_star_df = with_min_neighbor(graph_df, "low", salting).select(
            high, least("least", low).alias("low")
        )
        small_star_df = with_min_neighbor(large_star_df, "high", salting).select(
            when(low == col("least"), high).otherwise(low).alias("high"),
            col("least").alias("low"),
        )
        previous_metrics = metrics
        graph_df, metrics = materialize_with_metrics(
            small_star_df.distinct(), weight=endpoint_sum
        )

    components_df = nodes_df.join(graph_df.toDF("node", "component"), "node", "left")
    return components_df.withColumn("component", coalesce("component", "node"))


def absorption_probabilities(edges_df: DataFrame, absorbing_df: DataFrame) -> DataFrame:
    """Compute the probability that a random walk from ``source`` ends in each absorbing ``target``.

    ``chance`` holds the transition probability in ``edges_df`` and the absorption probability in
    the result. ``absorbing_df`` has one ``node`` per row. Walks also end at nodes with no outgoing
    edges. Each iteration squares the transition matrix, doubling the walk length covered, which
    suits the small state spaces of lifecycle models.
    """
    terminal_df = absorbing_df.select(
        col("node").alias("target"), lit(True).alias("ended")
    ).distinct()
    transitions_df = edges_df.join(
        terminal_df.toDF("source", "ended"), "source", "left_anti"
    )
    transitions_df = transitions_df.join(terminal_df, "target", "left").fillna(
        {"ended": False}
    )
    columns = ["source", "target", "ended", "chance"]
    walks_df = materialize(transitions_df.select(*columns))
    max_relative_change = 1.0
    while max_relative_change > CONVERGENCE_TOLERANCE:
        unabsorbed_df = walks_df.filter(~col("ended")).select(
            "source", "target", "chance"
        )
        continuations_df = walks_df.select(*columns).toDF(
            "via", "target", "ended", "onward"
        )
        extended_df = unabsorbed_df.toDF("source", "via", "so_far").join(
            continuations_df, "via"
        )
        path_prob = col("so_far") * col("onward")
        contributions_df = (
            walks_df.filter("ended")
            .select(*columns, lit(0.0).alias("gain"))
            .unionByName(
                extended_df.select(
                    "source",
                    "target",
                    "ended",
                    path_prob.alias("chance"),
                    path_prob.alias("gain"),
                )
            )
        )
        walks_df, metrics = materialize_with_metrics(
            contributions_df.groupBy("source", "target", "ended").agg(
                F.sum("chance").alias("chance"), F.sum("gain").alias("gain")
            ),
            growth=F.max(when(col("ended"), try_divide("gain", "chance"))),
        )
        max_relative_change = metrics["growth"] or 0.0
    return walks_df.filter("ended").select("source", "target", "chance")
