"""Planned supply metrics, computed from the relational model over the feed's full calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopgrid.model import FeedModel
from stopgrid.operators import exploration, geometry, supply, trips
from stopgrid.sources.schemas import SHAPES
from stopgrid.sources.scratch import materialize
from stopgrid.study import StudyTables


def stop_day_supply(spark: SparkSession, source: str) -> DataFrame:
    """Return the departure count, route count and service span per stop and date."""
    return FeedModel.open(spark, source).stop_day_supply


def route_day_supply(spark: SparkSession, source: str) -> DataFrame:
    """Count departures, trips and served stops per route and date."""
    return FeedModel.open(spark, source).route_day_supply


def stop_period_supply(spark: SparkSession, source: str) -> DataFrame:
    """Return the departure count, route count and service span per stop, date and time period."""
    return FeedModel.open(spark, source).stop_period_supply


def least_served_stop_days(
    spark: SparkSession, source: str, count: int = supply.DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``count`` (stop, date) pairs with the fewest departures, excluding those with none."""
    return supply.least_served_stop_days(stop_day_supply(spark, source), count)


def busiest_route_days(
    spark: SparkSession, source: str, count: int = supply.DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``count`` (route, date) pairs with the most departures."""
    return supply.busiest_route_days(route_day_supply(spark, source), count)


def lowest_average_offer(
    spark: SparkSession, source: str, count: int = supply.DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``count`` (stop, period) pairs with the lowest mean departures, ignoring dates with none."""
    return exploration.lowest_average_offer(
        FeedModel.open(spark, source).stop_period_departures(), count
    )


def route_departure_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count stop-period rows for each combination of route count and departure count."""
    return exploration.route_departure_counts(stop_period_supply(spark, source))


def route_departure_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Compute the correlation between route count and departure count across stop-period rows."""
    return exploration.route_departure_correlation(
        materialize(route_departure_counts(spark, source))
    )


def supply_by_mode(spark: SparkSession, source: str) -> DataFrame:
    """Count daily departures, routes, trips, stops and accessible departures by agency and mode."""
    model = FeedModel.open(spark, source)
    return supply.supply_by_mode(
        model.calls, model.service_date, model.route, model.stop
    )


def stop_service_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Return the service span and the longest gap between departures per stop and date."""
    model = FeedModel.open(spark, source)
    return supply.stop_service_gaps(model.calls, model.service_date)


def approx_daily_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Return approximate distinct counts of the stops, routes and trips in service on each date."""
    model = FeedModel.open(spark, source)
    return supply.approx_daily_coverage(model.calls, model.service_date)


def supply_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile daily departure counts in the raw feed against the counts after cleaning and loading."""
    model = FeedModel.open(spark, source)
    return supply.reconcile_daily_departures(
        StudyTables(model.feed).daily,
        supply.daily_supply(model.calls, model.service_date),
    )


def supply_with_weather(spark: SparkSession, source: str) -> DataFrame:
    """Return regional temperatures and planned departures for each date with weather observations."""
    model = FeedModel.open(spark, source)
    return supply.supply_with_weather(
        model.weather_observation, model.calls, model.service_date
    )


def route_vehicle_km(spark: SparkSession, source: str) -> DataFrame:
    """Compute planned vehicle-kilometres per route and date from shape lengths."""
    model = FeedModel.open(spark, source)
    return geometry.route_vehicle_km(
        model.trip, model.service_date, geometry.shape_lengths(model.feed[SHAPES])
    )


def route_headways(spark: SparkSession, source: str) -> DataFrame:
    """Return the trip count, mean headway and mean trip duration per date, route, direction and period."""
    model = FeedModel.open(spark, source)
    return trips.route_headways(trips.trip_spans(model.calls), model.service_date)


def peak_vehicles(spark: SparkSession, source: str) -> DataFrame:
    """Return the peak number of vehicles concurrently in service per agency, mode and date."""
    model = FeedModel.open(spark, source)
    return trips.peak_vehicles(
        trips.trip_spans(model.calls), model.service_date, model.route
    )


def block_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find trips that overlap an earlier trip with the same block and date, so one vehicle cannot run both."""
    model = FeedModel.open(spark, source)
    return trips.block_conflicts(
        trips.trip_spans(model.calls), model.service_date, model.trip
    )
