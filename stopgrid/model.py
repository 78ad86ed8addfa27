"""The relational timetable model and its supply views, derived lazily from a raw feed."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopgrid.concurrency import run_concurrently
from stopgrid.functions.text import stripped
from stopgrid.operators import cleaning, rules, supply
from stopgrid.operators.keyed import HotKeys, detect_hot_keys, lookup_join
from stopgrid.settings import CLEANING_REGION, DateRange, Region
from stopgrid.sources import schemas, weather
from stopgrid.sources.feed import Feed
from stopgrid.sources.scratch import materialize

# Source file and validation rules for each table that is loaded directly from a single feed file.
FILE_TABLES = {
    "agency": (schemas.AGENCY, rules.AGENCY),
    "route": (schemas.ROUTES, rules.ROUTE),
    "stop": (schemas.STOPS, rules.STOP),
    "service_date": (schemas.CALENDAR_DATES, rules.SERVICE_DATE),
    "trip": (schemas.TRIPS, rules.TRIP),
    "transfer": (schemas.TRANSFERS, rules.TRANSFER),
}


class FeedModel:
    """Tables defined as lazy plans over the raw feed, so a query computes only the tables and columns it uses.

    The ``*_lines`` properties hold a table's source lines, each with its ``reject_reason``. With ``shared``,
    trips and stop times are validated once and materialized, for jobs that derive several tables from them.
    """

    def __init__(
        self, feed: Feed, region: Region = CLEANING_REGION, shared: bool = False
    ) -> None:
        self.feed = feed
        self.region = region
        self._shared = shared

    @classmethod
    def open(cls, spark: SparkSession, source: str, shared: bool = False) -> FeedModel:
        return cls(Feed(spark, source), shared=shared)

    def _share(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self._shared else df

    def _screened(self, lines_df: DataFrame) -> DataFrame:
        lookups = run_concurrently(
            lines_df.sparkSession,
            [lambda: self.trip_index, lambda: self.stop_ids, lambda: self.hot_ids],
        )
        return cleaning.validate_stop_times(lines_df, *lookups)

    def _calls(self, staged_df: DataFrame) -> DataFrame:
        return supply.mark_hubs(
            rules.STOP_TIME.typed(staged_df, "loaded_trip.*"), self.hot_ids["stop_id"]
        )

    @cached_property
    def clean_stops(self) -> DataFrame:
        return cleaning.clean_stops(self.feed[schemas.STOPS], self.region)

    @cached_property
    def stop_ids(self) -> DataFrame:
        return rules.STOP.ids(self.stop_lines)

    @cached_property
    def trip_index(self) -> DataFrame:
        return cleaning.trip_index(self.trip_lines)

    @cached_property
    def hot_ids(self) -> HotKeys:
        return detect_hot_keys(self.feed[schemas.STOP_TIMES], "trip_id", "stop_id")

    @cached_property
    def screened_stop_times(self) -> DataFrame:
        return self._share(self._screened(self.feed[schemas.STOP_TIMES]))

    @cached_property
    def agency_lines(self) -> DataFrame:
        return rules.AGENCY.screen(self.feed[schemas.AGENCY])

    @cached_property
    def agency(self) -> DataFrame:
        return rules.AGENCY.loaded(self.agency_lines)

    @cached_property
    def route_lines(self) -> DataFrame:
        return rules.ROUTE.screen(
            self.feed[schemas.ROUTES], agency_id=self.agency.select("agency_id")
        )

    @cached_property
    def route(self) -> DataFrame:
        return rules.ROUTE.loaded(self.route_lines)

    @cached_property
    def stop_lines(self) -> DataFrame:
        return rules.STOP.screen(
            cleaning.with_coordinate_status(self.feed[schemas.STOPS], self.region)
        )

    @cached_property
    def stop(self) -> DataFrame:
        return rules.STOP.loaded(self.stop_lines).fillna({"location_type": 0})

    @cached_property
    def service(self) -> DataFrame:
        return cleaning.distinct_ids(self.feed[schemas.CALENDAR_DATES], "service_id")

    @cached_property
    def service_date_lines(self) -> DataFrame:
        return rules.SERVICE_DATE.screen(self.feed[schemas.CALENDAR_DATES])

    @cached_property
    def service_date(self) -> DataFrame:
        return rules.SERVICE_DATE.loaded(self.service_date_lines).withColumnRenamed(
            "date", "service_date"
        )

    @cached_property
    def shape(self) -> DataFrame:
        return cleaning.distinct_ids(self.feed[schemas.TRIPS], "shape_id")

    @cached_property
    def trip_lines(self) -> DataFrame:
        validated_df = rules.TRIP.screen(
            self.feed[schemas.TRIPS],
            detect_hot_keys(
                self.feed[schemas.TRIPS], "route_id", "service_id", "shape_id"
            ),
            route_id=rules.ROUTE.ids(self.route_lines),
            service_id=self.service,
            shape_id=cleaning.distinct_ids(self.feed[schemas.SHAPES], "shape_id"),
        )
        return self._share(validated_df)

    @cached_property
    def trip(self) -> DataFrame:
        return rules.TRIP.loaded(self.trip_lines)

    @cached_property
    def transfer_lines(self) -> DataFrame:
        return rules.TRANSFER.screen(
            self.feed[schemas.TRANSFERS],
            from_stop_id=self.stop_ids,
            to_stop_id=self.stop_ids,
        )

    @cached_property
    def transfer(self) -> DataFrame:
        return rules.TRANSFER.loaded(self.transfer_lines)

    @cached_property
    def stop_time_lines(self) -> DataFrame:
        return _to_staged_stop_times(self.screened_stop_times)

    @cached_property
    def stop_time(self) -> DataFrame:
        return rules.STOP_TIME.typed(self.stop_time_lines)

    @cached_property
    def calls(self) -> DataFrame:
        """The ``stop_time`` table in the schema expected by the supply operators."""
        return self._calls(self.stop_time_lines)

    def calls_of(self, trip_ids: DataFrame) -> DataFrame:
        """Return ``calls`` for the given trips. Trips are cleaned independently, so other trips are filtered out first."""
        lines_df = self.feed[schemas.STOP_TIMES].withColumn(
            "trip", F.expr(stripped("trip_id"))
        )
        return self._calls(
            _to_staged_stop_times(
                self._screened(
                    lookup_join(lines_df, trip_ids.toDF("trip"), "trip", "left_semi")
                )
            )
        )

    @cached_property
    def weather_lines(self) -> DataFrame:
        return weather.screen_lines(self.feed.weather_files)

    @cached_property
    def weather_observation(self) -> DataFrame:
        return weather.get_latest_observations(self.weather_lines)

    @cached_property
    def dropped_lines(self) -> dict[str, DataFrame]:
        """Rejected lines and their reject reasons, keyed by table name."""
        rejected_by_table = {
            name: table_rules.dropped(getattr(self, f"{name}_lines"))
            for name, (_, table_rules) in FILE_TABLES.items()
        }
        rejected_by_table["stop_time"] = rules.STOP_TIME.broken(self.stop_time_lines)
        rejected_by_table["weather_observation"] = weather.rejected_lines(
            self.weather_lines
        )
        return rejected_by_table

    @cached_property
    def stop_day_supply(self) -> DataFrame:
        return supply.stop_day_supply(self.calls, self.service_date, self.stop)

    @cached_property
    def route_day_supply(self) -> DataFrame:
        return supply.route_day_supply(self.calls, self.service_date, self.route)

    @cached_property
    def stop_period_supply(self) -> DataFrame:
        return supply.stop_period_supply(self.calls, self.service_date, self.stop)

    def stop_period_departures(self, date_range: DateRange | None = None) -> DataFrame:
        """Return the ``stop_period_supply`` departures with all ``stop`` columns, optionally filtered to a date range."""
        calendar_df = (
            self.service_date.filter(date_range.holds("service_date"))
            if date_range
            else self.service_date
        )
        return supply.stop_period_departures(self.calls, calendar_df, self.stop)


class CallsModel(FeedModel):
    """Feed model for jobs that derive tables from the loaded stop times and do not need the rejected ones.

    With ``shared``, only ``calls`` is materialized: it has half the columns of the validated lines and no raw text.
    """

    @cached_property
    def calls(self) -> DataFrame:
        return self._share(
            self._calls(
                _to_staged_stop_times(self._screened(self.feed[schemas.STOP_TIMES]))
            )
        )

    @cached_property
    def stop_time(self) -> DataFrame:
        return self.calls.select(*rules.STOP_TIME.names)


def _to_staged_stop_times(validated_df: DataFrame) -> DataFrame:
    """Apply the load rules to accepted stop times. Cleaning already looked up trips and stops, so no join is needed."""
    accepted_df = validated_df.filter("reject_reason IS NULL")
    return rules.STOP_TIME.screen(
        accepted_df.selectExpr("*", "loaded_trip IS NOT NULL AS trip_id_known")
    )
