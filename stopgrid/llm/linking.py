"""Find connected components of similar members within groups of any size, without materializing all pairs.

Tasks compare members in tiles of bounded size, and each tile emits at most one edge per member. A large group
is first split into blocks with a few anchor members replicated to every block, which connects a large cluster
of near-duplicates in linear time. Only members left outside the group's largest component are then compared
with every block, so no connection is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopgrid.llm.batches import lengths_to_offsets, map_batches
from stopgrid.llm.columns import find_hot_keys
from stopgrid.operators.interchanges import contract_to_stars
from stopgrid.operators.keyed import salted_join, repartition_for_fanout
from stopgrid.sources.scratch import materialize

LINKS_PER_TASK = 500_000
_EDGES_SCHEMA = "high long, low long"

# Takes two arrays of indices into a tile and returns the boolean adjacency matrix between them.
LinkPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds a LinkPredicate from a tile's payloads.
LinkPredicateFactory = Callable[[pa.Array], LinkPredicate]


def connect_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    compare: LinkPredicateFactory,
    block_weight: int,
) -> DataFrame:
    """Map each member's ``id`` to its ``root``, the minimum id in its connected component. Roots are omitted.

    ``members`` must be materialized, with distinct (``group``, ``id``) rows and a ``weight`` of at least 1.
    ``payloads`` has one ``payload`` per id. Each block has a total weight of about ``block_weight``, and a tile
    contains at most two blocks.
    """

    def find_edges(tiles: DataFrame) -> DataFrame:
        grouped = repartition_for_fanout(
            tiles.join(payloads, "id"), "group", "row", "column"
        ).groupBy("group", "row", "column")
        tile_payloads = grouped.agg(
            F.collect_list(F.struct("id", "payload")).alias("tile")
        ).select("tile")
        return map_batches(
            tile_payloads, partial(_find_tile_edges, compare), _EDGES_SCHEMA
        )

    n_blocks = F.least(F.count("*"), F.ceil(F.sum("weight") / block_weight))
    groups = materialize(
        members.groupBy("group").agg(
            F.sum("weight").alias("total"), n_blocks.alias("blocks")
        )
    )
    hot_keys = find_hot_keys(groups, "group", "total")
    members = salted_join(members, groups, "group", hot_keys, "id", "inner")
    members = members.selectExpr("*", "pmod(xxhash64(id, group), blocks) AS block")
    is_anchor = f"pmod(xxhash64(group, id), total) < {max(1, block_weight // 16)}"
    row_expr = (
        f"explode(if({is_anchor}, sequence(0L, blocks - 1), array(block))) AS row"
    )
    components = _connected_components(
        find_edges(members.selectExpr("group", "id", row_expr, "0L AS column"))
    )

    if not groups.filter("blocks > 1").isEmpty():
        unresolved = materialize(
            _flag_minority_members(
                members.filter("blocks > 1"), components, hot_keys, block_weight
            )
        )
        if not unresolved.isEmpty():
            all_members = unresolved.selectExpr(
                "group",
                "id",
                "block AS row",
                "explode(sequence(0L, columns - 1)) AS column",
            )
            minority_members = unresolved.filter("stray").selectExpr(
                "group",
                "id",
                "explode(sequence(0L, blocks - 1)) AS row",
                "pmod(xxhash64(id), columns) AS column",
            )
            components = _connected_components(
                components.union(find_edges(all_members.union(minority_members)))
            )
    return components.toDF("id", "root")


def _flag_minority_members(
    members: DataFrame, components: DataFrame, hot: list[int], block_weight: int
) -> DataFrame:
    """Return the members of groups that have more than one component.

    ``stray`` flags members outside the largest component, and ``columns`` is the number of blocks they need.
    """
    with_roots = members.join(components.toDF("id", "root"), "id", "left").withColumn(
        "root", F.coalesce("root", "id")
    )
    component_weights = with_roots.groupBy("group", "root").agg(
        F.sum("weight").alias("weight")
    )
    groups = component_weights.groupBy("group").agg(
        F.max(F.struct("weight", "root"))["root"].alias("main"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("columns"),
    )
    unresolved = salted_join(
        with_roots, groups.filter("columns > 0"), "group", hot, "id", "inner"
    )
    return unresolved.selectExpr(
        "group", "id", "block", "blocks", "columns", "root != main AS stray"
    )


def _find_tile_edges(
    compare: LinkPredicateFactory, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["tile"].flatten()
        ids = members.field("id").to_numpy()
        payloads = members.field("payload")
        roots = np.empty_like(ids)
        for start, stop in pairwise(
            lengths_to_offsets(batch["tile"].value_lengths().to_numpy()).tolist()
        ):
            roots[start:stop] = _min_reachable_ids(
                ids[start:stop], compare(payloads[start:stop])
            )
        yield pa.record_batch({"high": ids[ids != roots], "low": roots[ids != roots]})


def _min_reachable_ids(ids: np.ndarray, is_linked: LinkPredicate) -> np.ndarray:
    """Find each member's minimum reachable id by breadth-first search, skipping pairs already connected."""
    roots, unvisited = ids.copy(), np.argsort(ids)
    while len(unvisited) > 1:
        frontier, unvisited = unvisited[:1], unvisited[1:]
        root = ids[frontier[0]]
        while len(frontier) and len(unvisited):
            is_neighbour = is_linked(frontier, unvisited).any(axis=0)
            frontier = unvisited[is_neighbour]
            unvisited = unvisited[~is_neighbour]
            roots[frontier] = root
    return roots


def _connected_components(links: DataFrame) -> DataFrame:
    """Return an edge from each non-root node to the minimum node in its component.

    Contracting bounded partitions of the edges locally first reduces the number of distributed iterations.
    """
    links = materialize(links.distinct())
    partition_id = F.pmod(
        F.xxhash64("high"), F.lit(links.count() // LINKS_PER_TASK + 1)
    )
    return contract_to_stars(
        links.withColumn("share", partition_id)
        .groupBy("share")
        .applyInArrow(_contract_edges, _EDGES_SCHEMA)
    )


def _contract_edges(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [links["high"].to_numpy(), links["low"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    roots = nodes[parents]
    return pa.table({"high": nodes[nodes != roots], "low": roots[nodes != roots]})
