"""Exact spatial aggregation within a radius of each point, without a cross join."""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopgrid.operators.geometry import EARTH_RADIUS_KM, great_circle_km
from stopgrid.operators.keyed import lookup_join, union_all
from stopgrid.sources.scratch import materialize

# Each grid cell is subdivided into this many rows and columns.
_CELL_SUBDIVISIONS = 4
# Points less than a millimetre apart are treated as identical.
_POINT_TOLERANCE_KM = 1e-6


def aggregate_within_radius(
    points: DataFrame, radius_km: float, max_latitude: float
) -> DataFrame:
    """Return the sum of ``stops`` and the maximum ``best`` within the radius of each ``place``, including itself.

    ``points`` has one row per struct of ``lat`` and ``lon`` in radians, with absolute latitude at most
    ``max_latitude`` degrees. Points are bucketed into grid cells. Cells fully inside the radius contribute their
    aggregates, cells fully outside are pruned, and only cells on the boundary are subdivided.
    """
    points = materialize(points)
    cell_height = 1.01 * radius_km / EARTH_RADIUS_KM
    cell_width = cell_height / math.cos(math.radians(max_latitude))

    def cell_at_level(level: int) -> Column:
        y = F.col("place.lat") / cell_height
        x = F.col("place.lon") / cell_width
        return _grid_cell(
            F.floor(y * _CELL_SUBDIVISIONS**level),
            F.floor(x * _CELL_SUBDIVISIONS**level),
        )

    candidates = _explode_neighbour_cells(
        points.withColumn("square", cell_at_level(0)), 1, range(-1, 2)
    )
    matches = []
    for level in count():
        pairs = lookup_join(
            candidates,
            _summarise_cells(points.withColumn("square", cell_at_level(level))),
            "square",
        )
        distance = great_circle_km(F.col("place"), F.col("centre"))
        cell_radius = F.col("reach")
        pairs = pairs.filter(distance - cell_radius <= radius_km).withColumn(
            "inside", distance + cell_radius <= radius_km
        )
        pairs = materialize(pairs.select("place", "square", "stops", "best", "inside"))
        matches.append(pairs.filter("inside"))
        if (boundary_pairs := pairs.filter("NOT inside")).isEmpty():
            break
        candidates = _explode_neighbour_cells(
            boundary_pairs, _CELL_SUBDIVISIONS, range(_CELL_SUBDIVISIONS)
        )
    return (
        union_all(matches)
        .groupBy("place")
        .agg(F.sum("stops").alias("stops"), F.max("best").alias("best"))
    )


def _grid_cell(y: Column, x: Column) -> Column:
    return F.struct(y.alias("y"), x.alias("x"))


def _explode_neighbour_cells(pairs: DataFrame, scale: int, offsets: range) -> DataFrame:
    """Pair each point with the cells at ``offsets`` from its current cell, on a grid ``scale`` times as fine."""
    y = F.col("square.y") * scale
    x = F.col("square.x") * scale
    cells = F.array(*(_grid_cell(y + dy, x + dx) for dy in offsets for dx in offsets))
    return pairs.select("place", F.explode(cells).alias("square"))


def _summarise_cells(points: DataFrame) -> DataFrame:
    """Compute each cell's aggregates and the bounding circle of its points (``centre`` and radius ``reach``)."""
    cells = points.select("*", "place.*").groupBy("square")
    cells = cells.agg(
        F.sum("stops").alias("stops"),
        F.max("best").alias("best"),
        F.expr(
            "struct((min(lat) + max(lat)) / 2 AS lat, (min(lon) + max(lon)) / 2 AS lon) AS centre"
        ),
        F.expr("struct(min(lat) AS lat, min(lon) AS lon) AS south_west"),
        F.expr("struct(max(lat) AS lat, min(lon) AS lon) AS north_west"),
    )
    cell_radius = F.greatest(
        *(
            great_circle_km(F.col("centre"), F.col(corner))
            for corner in ("south_west", "north_west")
        )
    )
    cell_radius = F.when(cell_radius < _POINT_TOLERANCE_KM, 0).otherwise(cell_radius)
    return cells.select("square", "stops", "best", "centre", cell_radius.alias("reach"))
