"""Supply study tables, derived lazily from a raw feed."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stopgrid.concurrency import run_concurrently
from stopgrid.forecasting import calendar_baselines, comparison, poisson
from stopgrid.operators import grid, published_supply, service_levels, supply_patterns
from stopgrid.settings import DEFAULT_STUDY, Study
from stopgrid.sources.feed import Feed
from stopgrid.sources.schemas import CALENDAR_DATES, STOP_TIMES, STOPS, TRIPS
from stopgrid.sources.scratch import materialize

# The only feed files and columns that the study reads.
STUDY_COLUMNS = {
    STOP_TIMES: ("trip_id", "departure_time", "stop_id", "pickup_type"),
    TRIPS: ("route_id", "service_id", "trip_id"),
    CALENDAR_DATES: CALENDAR_DATES.columns,
    STOPS: ("stop_id", "stop_name", "stop_lat", "stop_lon", "parent_station"),
}


class StudyTables:
    """One lazy DataFrame per table. With ``shared``, tables with several consumers are materialized once."""

    def __init__(
        self, feed: Feed, study: Study = DEFAULT_STUDY, shared: bool = False
    ) -> None:
        self.feed = feed
        self.study = study
        self._shared = shared

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source: str,
        study: Study = DEFAULT_STUDY,
        shared: bool = False,
    ) -> StudyTables:
        return cls(Feed(spark, source, only=STUDY_COLUMNS), study, shared)

    def prepare(self) -> None:
        """Validate the feed and materialize the shared tables so that multiple threads can reuse them."""
        self.feed.require(*STUDY_COLUMNS)
        run_concurrently(
            self.by_service.sparkSession, [lambda: self.series, lambda: self.levels]
        )

    def _share(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self._shared else df

    @cached_property
    def stops(self) -> DataFrame:
        return published_supply.published_stops(self.feed[STOPS])

    @cached_property
    def active_days(self) -> DataFrame:
        return published_supply.active_days(self.feed[CALENDAR_DATES])

    @cached_property
    def by_service(self) -> DataFrame:
        return self._share(
            published_supply.service_stop_departures(
                self.feed[STOP_TIMES], self.feed[TRIPS]
            )
        )

    @cached_property
    def hot_services(self) -> list[str | None] | None:
        return published_supply.hot_services(self.feed[STOP_TIMES], self.feed[TRIPS])

    @cached_property
    def boardings(self) -> DataFrame:
        """The same departures as ``by_service``. Coarser aggregations are cheaper without it unless it is materialized."""
        return (
            self.by_service
            if self._shared
            else published_supply.boardings(self.feed[STOP_TIMES], self.feed[TRIPS])
        )

    @cached_property
    def service_totals(self) -> DataFrame:
        """The cheapest available input for aggregating departures by service."""
        if self._shared:
            return self.by_service
        return published_supply.trip_departures(self.feed[STOP_TIMES], self.feed[TRIPS])

    @cached_property
    def daily(self) -> DataFrame:
        return published_supply.daily_departures(
            self.service_totals, self.active_days, self.study.window
        )

    @cached_property
    def horizon(self) -> DataFrame:
        return published_supply.feed_horizon(self.daily, self.study.window)

    @cached_property
    def series(self) -> DataFrame:
        series = grid.supply_series(
            self.by_service, self.active_days, self.stops, self.study, self.hot_services
        )
        return self._share(series)

    @cached_property
    def network_series(self) -> DataFrame:
        return grid.network_series(
            self.boardings, self.active_days, self.stops, self.study
        )

    @cached_property
    def perimeter(self) -> DataFrame:
        return grid.perimeter(
            self.feed[STOP_TIMES], self.by_service, self.stops, self.series, self.study
        )

    @cached_property
    def profile(self) -> DataFrame:
        return supply_patterns.supply_profile(
            self.series if self._shared else self.network_series, self.study
        )

    @cached_property
    def levels(self) -> DataFrame:
        levels = service_levels.stop_service_levels(
            self.boardings, self.active_days, self.stops, self.study, self.hot_services
        )
        return self._share(levels)

    @cached_property
    def networks(self) -> DataFrame:
        return service_levels.network_service_levels(self.levels)

    @cached_property
    def baselines(self) -> DataFrame:
        return calendar_baselines.calendar_forecasts(self.series, self.study)

    @cached_property
    def boosted(self) -> DataFrame:
        return poisson.poisson_forecast(self.series, self.study)

    @cached_property
    def comparison(self) -> DataFrame:
        return self._share(comparison.compare_methods(self.baselines, self.boosted))
