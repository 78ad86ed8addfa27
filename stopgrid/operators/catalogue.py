"""Paginated searches and lookups on the loaded model. Results are ordered by a unique key, so pages are stable."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopgrid.operators.keyed import (
    get_hot_key_threshold,
    top_n_rows,
    lookup_join,
    with_position,
)
from stopgrid.operators.service_days import active_service_dates
from stopgrid.operators.supply import stop_day_supply

MAX_PAGE_SIZE = 1000


@dataclass(frozen=True)
class Page:
    """Pagination parameters: skip ``offset`` rows and return at most ``limit``."""

    limit: int = 100
    offset: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.limit <= MAX_PAGE_SIZE:
            raise ValueError(f"limit must lie in 1..{MAX_PAGE_SIZE}, not {self.limit}")
        if self.offset < 0:
            raise ValueError(f"offset must not be negative, as {self.offset} is")

    def of(self, df: DataFrame, *order: str) -> DataFrame:
        """Return the page's rows with their one-based global ``position``. Large offsets use distributed row numbering."""
        last_position = self.offset + self.limit
        numbered_df = (
            with_position(df, order)
            if self.offset > get_hot_key_threshold(df)
            else top_n_rows(df, order, last_position)
        )
        position = F.col("position").cast("bigint")
        return numbered_df.filter(
            position.between(self.offset + 1, last_position)
        ).select(position, *df.columns)


FIRST_PAGE = Page()


def search_stops(
    stop: DataFrame,
    name: str | None = None,
    coordinate_status: str | None = None,
    page: Page = FIRST_PAGE,
) -> DataFrame:
    """Search stops by literal name substring and coordinate status. Name matching ignores case for ASCII letters only."""
    if name is not None:
        stop = stop.filter(
            _ascii_lowercase(F.col("stop_name")).contains(_ascii_lowercase(F.lit(name)))
        )
    if coordinate_status is not None:
        stop = stop.filter(F.col("coordinate_status") == coordinate_status)
    return page.of(stop, "stop_id")


def get_stop(stop: DataFrame, stop_id: str) -> DataFrame:
    """Return the stop with this exact id, or an empty DataFrame if there is no match."""
    return stop.filter(F.col("stop_id") == stop_id)


def answer_lookups(requests: DataFrame, stop: DataFrame) -> DataFrame:
    """Look up the stop for each distinct ``GET`` in a request log and flag whether it was ``found``."""
    get_requests_df = (
        requests.filter(F.col("http_method") == "GET")
        .select("request_id", "stop_id")
        .distinct()
    )
    joined_df = lookup_join(
        get_requests_df, stop.withColumn("found", F.lit(True)), "stop_id", "left"
    )
    return joined_df.select(
        "request_id", F.col("found").isNotNull().alias("found"), *stop.columns
    )


def list_routes(route: DataFrame, page: Page = FIRST_PAGE) -> DataFrame:
    projected_df = route.select(
        "route_id", "agency_id", "route_short_name", "route_long_name", "route_type"
    )
    return page.of(projected_df, "route_id")


def list_agencies(agency: DataFrame) -> DataFrame:
    return agency.select("agency_id", "agency_name", "agency_timezone").orderBy(
        "agency_id"
    )


def stop_days(
    calls: DataFrame,
    service_date: DataFrame,
    stop: DataFrame,
    day: date | str | None = None,
    stop_id: str | None = None,
    page: Page = FIRST_PAGE,
) -> DataFrame:
    """Return a page of daily stop supply filtered by day (a date or ``YYYYMMDD`` string), stop, or both.

    Filters are applied before aggregation. At least one is required, so that a lookup never
    aggregates the whole timetable.
    """
    if day is None and stop_id is None:
        raise ValueError("give a date, a stop id or both")
    if stop_id is not None:
        calls = calls.filter(F.col("stop_id") == stop_id)
        stop = get_stop(stop, stop_id)
    if day is not None:
        service_date = service_date.filter(F.col("service_date") == as_date(day))
        calls = lookup_join(
            calls, active_service_dates(service_date), "service_id", "left_semi"
        )
    return page.of(
        stop_day_supply(calls, service_date, stop), "service_date", "stop_id"
    )


def as_date(day: date | str) -> date:
    if isinstance(day, date):
        return day
    if not re.fullmatch("[0-9]{8}", day):
        raise ValueError(f"{day!r} is not a date of the form YYYYMMDD")
    return date(int(day[:4]), int(day[4:6]), int(day[6:]))


def _ascii_lowercase(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
