"""Schemas for all inputs. Feed columns are always strings, so IDs such as ``0012`` keep their leading zeros."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from stopgrid.errors import FeedError


@dataclass(frozen=True)
class FeedFile:
    """Schema of a GTFS file: its columns, required header columns and primary key."""

    name: str
    columns: tuple[str, ...]
    required: tuple[str, ...]
    key: tuple[str, ...]

    @property
    def table_name(self) -> str:
        return f"gtfs_{self.name}"

    @property
    def file_name(self) -> str:
        return f"{self.name}.txt"

    @property
    def schema(self) -> str:
        return "line_no bigint, " + text_schema(self.columns)

    def check_header(self, header: Sequence[str], strict: bool) -> None:
        """Raise ``FeedError`` on missing required columns, duplicate columns or, if ``strict``, unknown columns."""
        violations = {
            "missing": [name for name in self.required if name not in header],
            "unknown": [name for name in header if strict and name not in self.columns],
            "repeated": sorted({name for name in header if header.count(name) > 1}),
        }
        if errors := [
            f"{kind} column {', '.join(columns)}"
            for kind, columns in violations.items()
            if columns
        ]:
            raise FeedError(f"{self.name}: {'; '.join(errors)}")


def text_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"`{name.replace('`', '``')}` string" for name in columns)


def _feed_file(name: str, columns: str, required: str, key: str) -> FeedFile:
    return FeedFile(
        name, tuple(columns.split()), tuple(required.split()), tuple(key.split())
    )


# Column names of the GTFS files, in published order.
AGENCY = _feed_file(
    "agency",
    "agency_id agency_name agency_url agency_timezone agency_lang agency_phone agency_fare_url agency_email",
    required="agency_id agency_name agency_timezone",
    key="agency_id",
)
FEED_INFO = _feed_file(
    "feed_info",
    "feed_publisher_name feed_publisher_url feed_lang feed_start_date feed_end_date feed_version",
    required="feed_publisher_name",
    key="",
)
ROUTES = _feed_file(
    "routes",
    "route_id agency_id route_short_name route_long_name route_desc route_type route_url route_color route_text_color",
    required="route_id agency_id route_long_name route_type",
    key="route_id",
)
STOPS = _feed_file(
    "stops",
    "stop_id stop_code stop_name stop_desc stop_lat stop_lon zone_id stop_url location_type parent_station "
    "wheelchair_boarding stop_timezone",
    required="stop_id stop_name stop_lat stop_lon",
    key="stop_id",
)
CALENDAR_DATES = _feed_file(
    "calendar_dates",
    "service_id date exception_type",
    required="service_id date exception_type",
    key="service_id date",
)
TRIPS = _feed_file(
    "trips",
    "route_id service_id trip_id trip_headsign trip_short_name direction_id block_id wheelchair_accessible "
    "bikes_allowed shape_id",
    required="route_id service_id trip_id",
    key="trip_id",
)
STOP_TIMES = _feed_file(
    "stop_times",
    "trip_id arrival_time departure_time stop_id stop_sequence pickup_type drop_off_type stop_headsign "
    "shape_dist_traveled timepoint",
    required="trip_id arrival_time departure_time stop_id stop_sequence",
    key="trip_id stop_sequence",
)
SHAPES = _feed_file(
    "shapes",
    "shape_id shape_pt_lat shape_pt_lon shape_pt_sequence shape_dist_traveled",
    required="shape_id shape_pt_lat shape_pt_lon shape_pt_sequence",
    key="shape_id shape_pt_sequence",
)
TRANSFERS = _feed_file(
    "transfers",
    "from_stop_id to_stop_id transfer_type min_transfer_time",
    required="from_stop_id to_stop_id transfer_type",
    key="from_stop_id to_stop_id transfer_type",
)
FEED_FILES = (
    AGENCY,
    FEED_INFO,
    ROUTES,
    STOPS,
    CALENDAR_DATES,
    TRIPS,
    STOP_TIMES,
    SHAPES,
    TRANSFERS,
)

RECEIVED_FILE_SCHEMA = (
    "file_id bigint, file_name string, received_at timestamp, content string"
)
STOP_REQUEST_SCHEMA = "request_id bigint, requested_at timestamp, logged_at timestamp, http_method string, stop_id string, body string"
