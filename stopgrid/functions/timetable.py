"""Timetable constants and helpers: time periods, networks, and the GTFS codes that define transit supply."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

SERVICE_RUNS = 1
CALL_FORBIDDEN = 1
WHEELCHAIR_YES = 1
TRANSFER_IMPOSSIBLE = 3

# Values of a stop's coordinate_status.
WITHIN_REGION, OUTSIDE_REGION, INVALID_COORDINATE = COORDINATE_STATUSES = (
    "within_pdl_bbox",
    "outside_pdl_bbox",
    "invalid_coordinate",
)


class Period(NamedTuple):
    name: str
    start_hour: int
    end_hour: int


# Time periods of a service day. The last one also covers all times past midnight.
PERIODS = (
    Period("night", 0, 6),
    Period("morning_peak", 6, 9),
    Period("morning", 9, 12),
    Period("midday", 12, 14),
    Period("afternoon", 14, 17),
    Period("evening_peak", 17, 20),
    Period("night_service", 20, 24),
)
PERIOD_NAMES = [period.name for period in PERIODS]
MORNING_PEAK = "morning_peak"


def period_of_hour(hour: Column) -> Column:
    """Map a non-negative integer hour to its time period."""
    *earlier_periods, last_period = PERIODS
    period_expr = F.when(hour >= last_period.start_hour, last_period.name)
    for period in earlier_periods:
        period_expr = period_expr.when(hour < period.end_hour, period.name)
    return period_expr


def period_of_seconds(seconds: Column) -> Column:
    return period_of_hour((seconds / 3600).cast("int"))


def period_order(period_name: Column) -> Column:
    """Return the 1-based position of the period within the day."""
    return F.array_position(F.lit(PERIOD_NAMES), period_name).cast("int")


def period_hours(period_name: Column) -> Column:
    """Return the nominal duration of the period in hours."""
    return F.element_at(
        F.lit([period.end_hour - period.start_hour for period in PERIODS]),
        period_order(period_name),
    )


def extract_network(stop_id: Column | str) -> Column:
    """Return the stop ID's prefix before the first colon, or the whole ID if it has no colon."""
    return F.substring_index(stop_id, ":", 1)


def is_pickup_drop_off_allowed(code: Column) -> Column:
    """Check whether a pickup or drop-off code allows boarding or alighting. Null counts as allowed."""
    return ~code.eqNullSafe(CALL_FORBIDDEN)
