"""Compute shape lengths and scheduled vehicle kilometres, and detect implausible hops between stops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopgrid.functions.measures import map_lookup, zero_if_null
from stopgrid.functions.text import integer, latitude, longitude, stripped
from stopgrid.operators.keyed import deduplicate_by_key, lookup_join, with_preceding
from stopgrid.operators.service_days import active_service_dates

EARTH_RADIUS_KM = 6371.0

# Sequence numbers per segment. Caps how many points of one shape are sorted together.
POINTS_PER_SEGMENT = 16_384

# Maximum plausible speed between two stops by route type: tram, rail, bus and ferry.
MAX_SPEED_KMH = {0: 100, 2: 350, 3: 150, 4: 80}
# Timetables are often rounded to whole minutes, so a hop may take this much longer than published.
TIME_TOLERANCE_SECONDS = 60


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two structs of ``lat`` and ``lon`` in radians, or null if either is null."""
    lat_term = F.sin((end["lat"] - start["lat"]) / 2)
    lon_term = F.sin((end["lon"] - start["lon"]) / 2)
    half_chord = F.sqrt(
        lat_term * lat_term
        + F.cos(start["lat"]) * F.cos(end["lat"]) * lon_term * lon_term
    )
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def shape_lengths(
    shapes: DataFrame, points_per_segment: int = POINTS_PER_SEGMENT
) -> DataFrame:
    """Compute ``length_km`` for each raw shape with at least two valid points.

    Each shape is split into segments of consecutive sequence numbers, which are measured separately and then
    merged. This distributes very long shapes across tasks.
    """
    parsed = shapes.selectExpr(
        "line_no",
        f"{stripped('shape_id')} AS shape_id",
        f"{integer('shape_pt_sequence')} AS sequence",
        f"radians({latitude('shape_pt_lat')}) AS lat",
        f"radians({longitude('shape_pt_lon')}) AS lon",
    )
    points = deduplicate_by_key(parsed.dropna(), ["shape_id", "sequence"]).select(
        "shape_id",
        F.floor(F.col("sequence") / points_per_segment).alias("stretch"),
        "sequence",
        F.struct("lat", "lon").alias("start"),
        F.struct("lat", "lon").alias("end"),
        F.lit(1).alias("points"),
        F.lit(0.0).alias("length_km"),
    )
    merged = _merge_segments(
        _merge_segments(points, ["shape_id", "stretch"], "sequence"),
        ["shape_id"],
        "stretch",
    )
    return merged.filter(F.col("points") >= 2).select("shape_id", "length_km")


def route_vehicle_km(
    trip: DataFrame, service_date: DataFrame, lengths: DataFrame
) -> DataFrame:
    """Sum trips and vehicle kilometres per route and date. ``measured_trips`` counts those with a known shape length."""
    by_shape = trip.groupBy("service_id", "route_id", "shape_id").agg(
        F.count("*").alias("trips")
    )
    by_service = (
        lookup_join(by_shape, lengths, "shape_id", "left")
        .groupBy("service_id", "route_id")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum(
                F.when(F.col("length_km").isNull(), 0).otherwise(F.col("trips"))
            ).alias("measured_trips"),
            F.sum(F.col("trips") * zero_if_null("length_km")).alias("vehicle_km"),
        )
    )
    totals = (
        F.sum(name).alias(name)
        for name in ("trip_count", "measured_trips", "vehicle_km")
    )
    return (
        lookup_join(by_service, active_service_dates(service_date), "service_id")
        .groupBy("service_date", "route_id")
        .agg(*totals)
    )


def implausible_hops(
    calls: DataFrame, stop: DataFrame, route: DataFrame, hot: bool
) -> DataFrame:
    """Return the calls that cannot be reached in time from the trip's previous call, labelled with a ``problem``.

    ``time_travel`` means the arrival precedes the previous departure. ``too_fast`` means the straight-line speed exceeds
    the route type's limit, which suggests wrong stop coordinates. ``hot`` indicates whether any trip id is a hot key.
    """
    stop_coords = stop.selectExpr(
        "stop_id", "struct(radians(stop_lat) AS lat, radians(stop_lon) AS lon) AS place"
    )
    time_columns = ("arrival_seconds", "departure_seconds")
    call = F.struct("stop_sequence", "stop_id", "departure_seconds", "place")
    calls_with_coords = lookup_join(
        calls.select("trip_id", "route_id", "stop_sequence", "stop_id", *time_columns),
        stop_coords,
        "stop_id",
    )
    hops = with_preceding(
        calls_with_coords,
        "previous",
        F.max,
        call,
        keys=["trip_id"],
        order=["stop_sequence"],
        hot=hot,
    ).select(
        "route_id",
        "trip_id",
        "stop_sequence",
        F.col("previous.stop_id").alias("from_stop_id"),
        F.col("stop_id").alias("to_stop_id"),
        F.expr("arrival_seconds - previous.departure_seconds AS hop_seconds"),
        great_circle_km(F.col("previous.place"), F.col("place")).alias("hop_km"),
    )

    def classify_hop(max_speed_kmh: Column | int) -> Column:
        max_km = (F.col("hop_seconds") + TIME_TOLERANCE_SECONDS) / 3600 * max_speed_kmh
        return F.when(F.col("hop_seconds") < 0, "time_travel").when(
            F.col("hop_km") > max_km, "too_fast"
        )

    # Pre-filter with the lowest speed limit, so only a few hops need the route join.
    candidates = hops.filter(classify_hop(min(MAX_SPEED_KMH.values())).isNotNull())
    classified = lookup_join(
        candidates, route.select("route_id", "route_type"), "route_id"
    ).withColumn(
        "problem", classify_hop(map_lookup(F.col("route_type"), MAX_SPEED_KMH))
    )
    return classified.filter("problem IS NOT NULL").drop("route_type")


def _merge_segments(segments: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Merge each key's ordered segments into one, including the distance between consecutive segments."""
    gap_km = great_circle_km(F.col("previous_end"), F.col("start"))
    return (
        segments.withColumn(
            "previous_end", F.lag("end").over(Window.partitionBy(*keys).orderBy(order))
        )
        .groupBy(*keys)
        .agg(
            F.min_by("start", order).alias("start"),
            F.max_by("end", order).alias("end"),
            F.sum("points").alias("points"),
            F.sum(F.col("length_km") + zero_if_null(gap_km)).alias("length_km"),
        )
    )
