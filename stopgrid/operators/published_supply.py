"""Departure counts and effective date coverage, computed directly from the raw feed.

The study uses the feed as published. It only needs each row's trip, stop and hour, so it keeps rows
that the relational model would reject for other violations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopgrid.functions.measures import zero_if_null
from stopgrid.functions.text import (
    calendar_date,
    integer,
    leading_hour,
    number,
    parse_valid_rows,
    strip_columns,
    stripped,
)
from stopgrid.functions.timetable import CALL_FORBIDDEN, SERVICE_RUNS, period_of_hour
from stopgrid.operators.keyed import (
    repartition_if_needed,
    detect_hot_keys,
    null_safe_isin,
    sized_deduplicate_by_key,
    sized_lookup_join,
    estimate_num_partitions,
)
from stopgrid.operators.service_days import daily_total
from stopgrid.settings import DateRange

# A date is complete if its departures exceed this fraction of the busiest date's.
FULL_DAY_SHARE = 0.25


def boardings(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Return one row per boardable stop time, with its service, stop, time period and ``departures`` set to 1.

    Duplicate trips take the service from their first row.
    """
    boardable_df = _boardable_lines(stop_times)
    return sized_lookup_join(
        boardable_df, _trip_services(trips), "trip_id", stop_times
    ).select(
        "service_id",
        "stop_id",
        period_of_hour(F.col("hour")).alias("time_period"),
        F.lit(1).alias("departures"),
    )


def service_stop_departures(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Count ``boardings`` by service, stop and time period, keeping the number of groups per task bounded."""
    group_keys = ("service_id", "stop_id", "time_period")
    grouped = repartition_if_needed(
        boardings(stop_times, trips), estimate_num_partitions(stop_times), *group_keys
    ).groupBy(*group_keys)
    return grouped.agg(F.count("*").alias("departures"))


def route_stop_departures(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Count ``boardings`` by service, route and stop. The route comes from the trip's first row and may be null."""
    joined_df = sized_lookup_join(
        _boardable_lines(stop_times),
        _trip_services(trips, "route_id"),
        "trip_id",
        stop_times,
    )
    return joined_df.groupBy("service_id", "route_id", "stop_id").agg(
        F.count("*").alias("departures")
    )


def trip_departures(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Count ``boardings`` by trip, pre-aggregating before any shuffle, for totals that need no stop or period."""
    counts_df = (
        _boardable_lines(stop_times)
        .groupBy("trip_id")
        .agg(F.count("*").alias("departures"))
    )
    return counts_df.join(_trip_services(trips).hint("merge"), "trip_id")


def hot_services(stop_times: DataFrame, trips: DataFrame) -> list[str | None] | None:
    """Return the services that are hot keys in ``trips`` or have a trip that is a hot key in ``stop_times``.

    Skips detection and returns None for small feeds.
    """
    if not estimate_num_partitions(stop_times, trips, growth=2):
        return None
    service_ids = detect_hot_keys(trips, "service_id")["service_id"]
    if hot_trips := detect_hot_keys(stop_times, "trip_id")["trip_id"]:
        service_ids += [
            trip.service_id
            for trip in _trip_services(trips)
            .filter(null_safe_isin("trip_id", hot_trips))
            .collect()
        ]
    return service_ids


def forbids_boarding() -> Column:
    """Return whether a raw stop time's pickup code forbids boarding. False for blank or unparseable codes."""
    return F.expr(
        f"(pickup_type != '0' AND {integer('pickup_type')} = {CALL_FORBIDDEN}) IS TRUE"
    )


def lines_without_hour(stop_times: DataFrame) -> DataFrame:
    """Return the raw rows that have no valid departure hour and so cannot be assigned a time period."""
    return stop_times.filter(f"({leading_hour('departure_time')} >= 0) IS NOT TRUE")


def active_days(calendar_dates: DataFrame) -> DataFrame:
    """Return the distinct ``service_id`` and ``service_date`` pairs that any raw row marks as active."""
    active_df = calendar_dates.filter(
        f"exception_type = '{SERVICE_RUNS}' OR {integer('exception_type')} = {SERVICE_RUNS}"
    )
    return parse_valid_rows(
        active_df, service_id=stripped("service_id"), service_date=calendar_date("date")
    ).distinct()


def published_stops(stops: DataFrame) -> DataFrame:
    """Deduplicate raw stops by id, keeping the first row. Unparseable coordinates become null."""
    parsed_df = stops.selectExpr(
        "line_no",
        *(
            f"{stripped(name)} AS {name}"
            for name in ("stop_id", "stop_name", "parent_station")
        ),
        *(f"{number(name)} AS {name}" for name in ("stop_lat", "stop_lon")),
    )
    return sized_deduplicate_by_key(parsed_df.filter("stop_id IS NOT NULL"), "stop_id")


def daily_departures(
    service_departures: DataFrame, active_dates: DataFrame, window: DateRange
) -> DataFrame:
    """Return total departures for each date that has any, with an ``in_window`` flag."""
    return daily_total(service_departures, active_dates, "departures").withColumn(
        "in_window", window.holds("service_date")
    )


def weekly_mean_departures(daily_df: DataFrame) -> DataFrame:
    """Average departures by week ending Sunday, over the dates that have any. Empty weeks get a null mean."""
    sunday = F.date_add("service_date", 6 - F.weekday("service_date"))
    weekly_df = daily_df.groupBy(sunday.alias("sunday")).agg(
        F.count("*").alias("days"), F.avg("departures").alias("mean")
    )
    fill_until = F.coalesce(
        F.date_sub(F.lead("sunday").over(Window.orderBy("sunday")), 7), "sunday"
    )
    gaps_df = weekly_df.withColumn(
        "weeks_covered", (F.datediff(fill_until, "sunday") / 7).cast("int")
    )
    return gaps_df.selectExpr(
        "*", "explode(sequence(0, weeks_covered)) AS later"
    ).selectExpr(
        "date_add(sunday, 7 * later) AS week_ending",
        "if(later = 0, days, 0) AS day_count",
        "if(later = 0, mean, NULL) AS mean_departures",
    )


def feed_horizon(daily_df: DataFrame, window: DateRange) -> DataFrame:
    """Return the feed's overall and complete date ranges, and its median daily departures.

    Medians cover the window's weekdays and the following year. Calendars often extend for years with only a
    handful of trips, and such dates are not meaningful for evaluation.
    """
    service_date = F.col("service_date")
    departures = F.col("departures")
    next_year = window.last.year + 1

    def floor_median_where(condition: Column) -> Column:
        return zero_if_null(F.floor(F.median(F.when(condition, departures))))

    is_complete = (
        departures > F.max(departures).over(Window.partitionBy()) * FULL_DAY_SHARE
    )
    return daily_df.withColumn("full_date", F.when(is_complete, service_date)).agg(
        F.min(service_date).alias("date_min"),
        F.max(service_date).alias("date_max"),
        F.min("full_date").alias("first_full_date"),
        F.max("full_date").alias("last_full_date"),
        floor_median_where(
            window.holds("service_date") & (F.weekday(service_date) < 5)
        ).alias("median_weekday"),
        floor_median_where(F.year(service_date) == next_year).alias(
            f"median_{next_year}"
        ),
    )


def _boardable_lines(stop_times: DataFrame) -> DataFrame:
    return parse_valid_rows(
        stop_times.filter(~forbids_boarding()),
        trip_id=stripped("trip_id"),
        stop_id=stripped("stop_id"),
        hour=leading_hour("departure_time"),
    ).filter("hour >= 0")


def _trip_services(trips: DataFrame, *extra_cols: str) -> DataFrame:
    stripped_df = strip_columns(trips, "trip_id", "service_id", *extra_cols)
    return sized_deduplicate_by_key(stripped_df, "trip_id").filter(
        "service_id IS NOT NULL"
    )
