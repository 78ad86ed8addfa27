"""Find interchange areas: the connected components of the transfer graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopgrid.functions.timetable import TRANSFER_IMPOSSIBLE, extract_network
from stopgrid.operators.keyed import lookup_join
from stopgrid.sources.scratch import materialize


def possible_transfers(transfer: DataFrame) -> DataFrame:
    """Filter out impossible transfers and transfers from a stop to itself."""
    return transfer.filter(
        f"transfer_type != {TRANSFER_IMPOSSIBLE} AND from_stop_id != to_stop_id"
    )


def transfer_clusters(stop: DataFrame, transfer: DataFrame) -> DataFrame:
    """Assign each stop to a cluster, identified by its lowest stop id, and add the cluster's stop and network counts."""
    edges = possible_transfers(transfer).selectExpr(
        "greatest(from_stop_id, to_stop_id) AS high",
        "least(from_stop_id, to_stop_id) AS low",
    )
    roots = contract_to_stars(edges).selectExpr("high AS stop_id", "low")
    members = stop.join(roots, "stop_id", "left").select(
        "stop_id", F.coalesce("low", "stop_id").alias("cluster_id")
    )
    clusters = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        F.count_distinct(extract_network("stop_id")).alias("network_count"),
    )
    return lookup_join(members, clusters, "cluster_id").select(
        "stop_id", *clusters.columns
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewrite ``high``-``low`` edges until each connected component is a star centred on its lowest node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, each step halves the length of a chain, and
    adjacency lists are never collected.
    """
    while True:
        edges = materialize(edges.distinct())
        symmetric_edges = edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, other)"
        )
        nodes = symmetric_edges.groupBy("node").agg(
            F.count("*").alias("degree"), F.min("other").alias("lowest")
        )
        if nodes.filter("degree > 1 AND lowest < node").isEmpty():
            return edges

        # Large star: connect each node's higher neighbours to the minimum of the node and its neighbours.
        targets = nodes.selectExpr("node AS low", "least(node, lowest) AS target")
        edges = lookup_join(edges, targets, "low").selectExpr("high", "target AS low")
        # Small star: connect each node and its other lower neighbours to its lowest neighbour.
        targets = edges.groupBy("high").agg(F.min("low").alias("target"))
        edges = lookup_join(edges, targets, "high").selectExpr(
            "if(low = target, high, low) AS high", "target AS low"
        )
