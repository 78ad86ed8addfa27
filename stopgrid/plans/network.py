"""Plans for graph analysis of the timetable: transfer clusters and reachability from a stop."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stopgrid.model import FeedModel
from stopgrid.operators import connections, interchanges, journeys
from stopgrid.settings import MAIN_INTERCHANGE, TYPICAL_WORKING_DAY

DEFAULT_START_SECONDS = 7 * 3600


def transfer_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Assign each stop to its connected component in the transfer graph."""
    model = FeedModel.open(spark, source)
    return interchanges.transfer_clusters(model.stop, model.transfer)


def transfer_waits(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate connection wait times and count arrivals with no connection, per transfer and date."""
    model = FeedModel.open(spark, source)
    return connections.transfer_waits(model.calls, model.service_date, model.transfer)


def rides_from_hub(
    spark: SparkSession,
    source: str,
    origin: str = MAIN_INTERCHANGE,
    day: date = TYPICAL_WORKING_DAY,
) -> DataFrame:
    """Return the minimum number of rides from ``origin`` to each stop on ``day``."""
    return journeys.fewest_rides(
        _build_day_network(day, FeedModel.open(spark, source)), origin
    )


def earliest_arrival_from_hub(
    spark: SparkSession,
    source: str,
    origin: str = MAIN_INTERCHANGE,
    day: date = TYPICAL_WORKING_DAY,
    start_seconds: int = DEFAULT_START_SECONDS,
) -> DataFrame:
    """Return the earliest scheduled arrival at each stop reachable from ``origin`` on ``day``."""
    return journeys.earliest_arrivals(
        _build_day_network(day, FeedModel.open(spark, source)), origin, start_seconds
    )


def _build_day_network(day: date, model: FeedModel) -> journeys.DayNetwork:
    return journeys.DayNetwork.on(
        day, model.calls, model.service_date, model.stop, model.transfer
    )
