"""Plans for the study's descriptive tables, built from the raw feed. ``study`` sets the region, dates and calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopgrid.operators import grid, published_supply, service_levels, supply_patterns
from stopgrid.settings import DEFAULT_STUDY, Study
from stopgrid.sources.scratch import materialize
from stopgrid.study import StudyTables


def daily_departures(
    spark: SparkSession, source: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return total departures per feed date, flagging dates within the study window."""
    return StudyTables.open(spark, source, study).daily


def weekly_mean_departures(spark: SparkSession, source: str) -> DataFrame:
    """Return mean daily departures per week, which shows where timetable coverage ends."""
    return published_supply.weekly_mean_departures(daily_departures(spark, source))


def feed_horizon(
    spark: SparkSession, source: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the date range over which the feed is complete, regardless of its declared calendar."""
    return StudyTables.open(spark, source, study).horizon


def supply_grid(
    spark: SparkSession, source: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return a zero-filled grid of departures by regional stop, study date and period, with calendar flags."""
    return grid.supply_grid(StudyTables.open(spark, source, study).series, study)


def study_perimeter(
    spark: SparkSession, source: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Summarise the study's scope: no-pickup stop times, out-of-region stops and grid rows with zero departures."""
    return StudyTables.open(spark, source, study, shared=True).perimeter


def supply_profile(
    spark: SparkSession, source: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return regional departures per normal day and per hour, by day type and period."""
    return StudyTables.open(spark, source, study).profile


def network_supply_breaks(
    spark: SparkSession, source: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return working-day supply per network and week, flagging week-over-week changes of more than 10%."""
    return supply_patterns.network_supply_breaks(
        StudyTables.open(spark, source, study).network_series, study
    )


def approx_supply_quantiles(
    spark: SparkSession, source: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return approximate quantiles of daily departures per stop, by network and day type."""
    return supply_patterns.approx_supply_quantiles(
        StudyTables.open(spark, source, study).series, study
    )


def stop_service_levels(
    spark: SparkSession, source: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each regional stop's mean departures over recent normal working days, and its service class."""
    return StudyTables.open(spark, source, study).levels


def network_service_levels(
    spark: SparkSession, source: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each network's median supply per stop and its shares of underserved stops."""
    return StudyTables.open(spark, source, study).networks


def service_kpi_slices(
    spark: SparkSession, source: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the dashboard KPIs for every combination of network and service class filters."""
    return service_levels.kpi_slices(stop_service_levels(spark, source, study))


def station_service_levels(
    spark: SparkSession, source: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Roll up service levels from platforms to their parent stations."""
    tables = StudyTables.open(spark, source, study)
    return service_levels.station_service_levels(tables.levels, tables.stops, study)


def territory_coverage(
    spark: SparkSession, source: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Aggregate service levels by 1/8-degree geographic grid cell."""
    return service_levels.territory_coverage(
        stop_service_levels(spark, source, study), study
    )


def walkable_supply(
    spark: SparkSession, source: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the maximum supply within walking distance of each stop.

    This distinguishes isolated stops from minor stops near a hub.
    """
    return service_levels.walkable_supply(
        materialize(stop_service_levels(spark, source, study)), study
    )
