"""Service levels on a recent normal working day, by stop, network, station and sector."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopgrid.errors import InsufficientDataError
from stopgrid.functions.measures import fraction_where
from stopgrid.functions.timetable import MORNING_PEAK, extract_network
from stopgrid.operators.grid import filter_to_region
from stopgrid.operators.keyed import (
    shuffle_hash_join,
    lookup_join,
    with_key_exists_flag,
    estimate_num_partitions,
    with_position,
)
from stopgrid.operators.surroundings import aggregate_within_radius
from stopgrid.settings import Day, Study

# Minimum departures per day for service classes 2, 3 and 4. Class 1 is under-served.
CLASS_THRESHOLDS = (5, 20, 50)
SERVICE_CLASSES = (1, 2, 3, 4)
UNDER_SERVED = 1

SECTORS_PER_DEGREE = 8

WALK_METRES = 400


def measured_days(study: Study) -> list[Day]:
    if days := [day for day in study.days(study.recent) if day.is_normal_working_day]:
        return days
    raise InsufficientDataError("the study's recent dates hold no normal working day")


def service_class(departures_per_day: Column) -> Column:
    return sum(
        (
            (departures_per_day >= threshold).cast("int")
            for threshold in CLASS_THRESHOLDS
        ),
        F.lit(UNDER_SERVED),
    )


def stop_service_levels(
    service_departures: DataFrame,
    active_dates: DataFrame,
    stops: DataFrame,
    study: Study,
    hot_services: Sequence | None = None,
) -> DataFrame:
    """Compute daily departures, morning peak departures and the service class for each stop in the study region.

    Each service's departures are weighted by the number of measured days on which it runs, which avoids
    expanding to one row per date. Stops served only on other days of the window get zeros.
    """
    measured_dates = [day.service_date for day in measured_days(study)]
    in_window_df = active_dates.filter(study.window.holds("service_date"))
    weights_df = in_window_df.groupBy("service_id").agg(
        F.count_if(F.col("service_date").isin(measured_dates)).alias("days")
    )
    departures = F.col("departures") * F.col("days")
    peak_departures = F.when(
        F.col("time_period") == MORNING_PEAK, departures
    ).otherwise(0)
    daily_means = (
        shuffle_hash_join(
            service_departures,
            weights_df,
            "service_id",
            estimate_num_partitions(service_departures, growth=2),
            hot_services,
        )
        .groupBy("stop_id")
        .agg(
            (F.sum(departures) / len(measured_dates)).alias("departures_per_day"),
            (F.sum(peak_departures) / len(measured_dates)).alias("peak"),
        )
    )
    return daily_means.join(filter_to_region(stops, study), "stop_id").select(
        "stop_id",
        "stop_name",
        extract_network("stop_id").alias("network"),
        "stop_lat",
        "stop_lon",
        "departures_per_day",
        F.col("peak").alias("morning_peak_per_day"),
        (F.col("peak") == 0).alias("no_morning_peak"),
        service_class(F.col("departures_per_day")).alias("service_class"),
    )


def kpi_aggregates() -> list[Column]:
    """Return the KPI aggregate expressions for a group of stops.

    The median is exact. Spark keeps one counter per distinct value and merges the counters before the
    shuffle. Departure counts are integers, so even large groups have few distinct values.
    """
    return [
        F.count("*").alias("stop_count"),
        F.median("departures_per_day").alias("median_departures"),
        fraction_where(F.col("departures_per_day") < CLASS_THRESHOLDS[0]).alias(
            "share_under_5"
        ),
        fraction_where(F.col("no_morning_peak")).alias("share_no_peak"),
    ]


def network_service_levels(stop_levels: DataFrame) -> DataFrame:
    """Compute ``kpi_aggregates`` for each network, with its rank by stop count as ``position``."""
    network_kpis = stop_levels.groupBy("network").agg(*kpi_aggregates())
    ranked_df = with_position(network_kpis, [F.desc("stop_count"), "network"])
    return ranked_df.select(
        "network", F.col("position").cast("int"), *network_kpis.columns[1:]
    )


def kpi_slices(stop_levels: DataFrame) -> DataFrame:
    """Compute ``kpi_aggregates`` over a network and class cube for dashboard filters; ``*`` and 0 mean all."""
    by_network = F.col("network").isNotNull()
    by_class = F.col("service_class").isNotNull()
    slice_name = (
        F.when(by_network & by_class, "network_class")
        .when(by_network, "network")
        .when(by_class, "class")
    )
    total_stops = F.sum("stop_count").over(Window.partitionBy("network", by_class))
    cube_df = stop_levels.cube("network", "service_class").agg(*kpi_aggregates())
    return cube_df.select(
        slice_name.otherwise("all").alias("slice"),
        F.coalesce("network", F.lit("*")).alias("network"),
        F.coalesce("service_class", F.lit(0)).alias("service_class"),
        *cube_df.columns[2:],
        (F.col("stop_count") / total_stops).alias("class_share"),
    )


def station_service_levels(
    stop_levels: DataFrame, stops: DataFrame, study: Study
) -> DataFrame:
    """Roll up platforms to their parent station. A stop without a known parent is treated as its own station."""
    child_stops = stops.select("stop_id", "parent_station").filter(
        "parent_station IS NOT NULL"
    )
    child_stops = with_key_exists_flag(
        child_stops, "parent_station", stops.select("stop_id")
    ).filter("parent_station_known")
    return (
        stop_levels.join(child_stops, "stop_id", "left")
        .groupBy(F.coalesce("parent_station", "stop_id").alias("station_id"))
        .agg(
            F.count("*").alias("stop_count"),
            F.count_if(F.col("service_class") == UNDER_SERVED).alias("low_stop_count"),
            _exact_total("departures_per_day", study),
            _exact_total("morning_peak_per_day", study),
        )
        .withColumn("service_class", service_class(F.col("departures_per_day")))
    )


def territory_coverage(
    stop_levels: DataFrame, study: Study, sectors_per_degree: int = SECTORS_PER_DEGREE
) -> DataFrame:
    """Aggregate supply by square map sector. A sector is under-served if all of its stops are."""
    is_under_served = F.col("service_class") == UNDER_SERVED
    return stop_levels.groupBy(
        F.floor(F.col("stop_lat") * sectors_per_degree).cast("int").alias("cell_row"),
        F.floor(F.col("stop_lon") * sectors_per_degree).cast("int").alias("cell_col"),
    ).agg(
        F.count("*").alias("stop_count"),
        F.count_distinct("network").alias("network_count"),
        _exact_total("departures_per_day", study),
        F.max("departures_per_day").alias("best_stop_per_day"),
        fraction_where(is_under_served).alias("share_under_5"),
        F.bool_and(is_under_served).alias("under_served"),
    )


def walkable_supply(
    stop_levels: DataFrame, study: Study, walk_metres: int = WALK_METRES
) -> DataFrame:
    """Count the stops within walking distance of each stop and find their maximum daily departures.

    An under-served stop only matters if it is ``isolated``: no stop within a straight-line distance of
    ``walk_metres``, including itself, is above class 1.
    """
    located_stops = stop_levels.selectExpr(
        "*", "struct(radians(stop_lat) AS lat, radians(stop_lon) AS lon) AS place"
    )
    locations_df = located_stops.groupBy("place").agg(
        F.count("*").alias("stops"), F.max("departures_per_day").alias("best")
    )
    nearby_df = aggregate_within_radius(
        locations_df, walk_metres / 1000, max(-study.region.south, study.region.north)
    )
    return lookup_join(
        located_stops,
        nearby_df.toDF("place", "nearby_stop_count", "best_nearby_per_day"),
        "place",
    ).select(
        "stop_id",
        "departures_per_day",
        "nearby_stop_count",
        "best_nearby_per_day",
        (service_class(F.col("best_nearby_per_day")) == UNDER_SERVED).alias("isolated"),
    )


def _exact_total(mean_col: str, study: Study) -> Column:
    """Sum daily means as whole departure counts to avoid floating-point error.

    Summing fifty doubles of 0.1 directly would fall just below the class threshold of 5.
    """
    day_count = len(measured_days(study))
    return (F.sum(F.rint(F.col(mean_col) * day_count)) / day_count).alias(mean_col)
