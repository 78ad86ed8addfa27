"""DuckDB SQL CTEs for cleaning, the relational model and its supply views."""

from stopgrid.sources.feed_sql import (
    PERIODS,
    STRIPPED_LINES,
    day,
    qualify_first_line,
    parse_integer,
    parse_double,
    period_of_hour,
    parse_seconds,
)


def _optional_code(column: str, max_code: int) -> str:
    return f"({column} IS NULL OR {parse_integer(column)} BETWEEN 0 AND {max_code})"


_CLEANING = f"""
clean_stops AS (
    SELECT line_no, stop_id, stop_name, stop_lat, stop_lon, location_type, wheelchair_boarding,
           CASE WHEN {parse_double("stop_lat")} IS NULL OR {parse_double("stop_lon")} IS NULL THEN 'invalid_coordinate'
                WHEN {parse_double("stop_lat")} BETWEEN 46.0 AND 48.6 AND {parse_double("stop_lon")} BETWEEN -2.4 AND 0.5
                    THEN 'within_pdl_bbox'
                ELSE 'outside_pdl_bbox' END AS coordinate_status
    FROM stops),
first_trips AS (SELECT * FROM trips WHERE trip_id IS NOT NULL {qualify_first_line("trip_id")}),
parsed_stop_times AS (
    SELECT s.line_no, trip_id, service_id, route_id, shape_id, stop_id, {parse_integer("stop_sequence")} AS stop_sequence,
           {parse_seconds("arrival_time")} AS arrival_seconds, {parse_seconds("departure_time")} AS departure_seconds,
           pickup_type, drop_off_type
    FROM stop_times s LEFT JOIN first_trips USING (trip_id)),
faulted_stop_times AS (
    SELECT *,
           CASE WHEN (stop_id IN (SELECT stop_id FROM stops) AND route_id IN (SELECT route_id FROM routes)
                      AND service_id IN (SELECT service_id FROM calendar_dates)
                      AND (shape_id IS NULL OR shape_id IN (SELECT shape_id FROM shapes))) IS NOT TRUE
                    THEN 'missing_reference'
                WHEN arrival_seconds IS NULL OR departure_seconds IS NULL OR stop_sequence IS NULL
                    THEN 'invalid_time_or_sequence'
                WHEN arrival_seconds > departure_seconds THEN 'arrival_after_departure' END AS fault
    FROM parsed_stop_times),
screened_stop_times AS (
    SELECT * EXCLUDE (fault),
           coalesce(fault, CASE WHEN EXISTS (
               SELECT 1 FROM faulted_stop_times e
               WHERE e.trip_id = s.trip_id AND e.fault IS NULL AND e.line_no < s.line_no
                 AND e.stop_sequence >= s.stop_sequence) THEN 'non_increasing_sequence' END) AS reject_reason
    FROM faulted_stop_times s),
clean_stop_times AS (SELECT * EXCLUDE (reject_reason) FROM screened_stop_times WHERE reject_reason IS NULL)"""

_TABLES = f"""
model_agency AS (
    SELECT * EXCLUDE (line_no) FROM agency
    WHERE agency_id IS NOT NULL AND agency_name IS NOT NULL AND agency_timezone IS NOT NULL
    {qualify_first_line("agency_id")}),
model_route AS (
    SELECT * EXCLUDE (line_no) REPLACE ({parse_integer("route_type")} AS route_type) FROM routes
    WHERE route_id IS NOT NULL AND route_long_name IS NOT NULL AND {parse_integer("route_type")} IN (0, 2, 3, 4)
      AND agency_id IN (SELECT agency_id FROM model_agency)
    {qualify_first_line("route_id")}),
model_stop AS (
    SELECT stop_id, stop_name, {parse_double("s.stop_lat")} AS stop_lat, {parse_double("s.stop_lon")} AS stop_lon,
           coalesce({parse_integer("s.location_type")}, 0) AS location_type,
           {parse_integer("s.wheelchair_boarding")} AS wheelchair_boarding, coordinate_status
    FROM clean_stops s
    WHERE stop_id IS NOT NULL AND stop_name IS NOT NULL
      AND {parse_double("s.stop_lat")} BETWEEN -90 AND 90 AND {parse_double("s.stop_lon")} BETWEEN -180 AND 180
      AND {_optional_code("s.location_type", 4)} AND {_optional_code("s.wheelchair_boarding", 2)}
    {qualify_first_line("stop_id")}),
model_service AS (SELECT DISTINCT service_id FROM calendar_dates WHERE service_id IS NOT NULL),
model_service_date AS (
    SELECT service_id, {day("c.date")} AS service_date, {parse_integer("c.exception_type")} AS exception_type
    FROM calendar_dates c
    WHERE service_id IS NOT NULL AND {day("c.date")} IS NOT NULL AND {parse_integer("c.exception_type")} IN (1, 2)
    {qualify_first_line("service_id, c.date")}),
model_shape AS (SELECT DISTINCT shape_id FROM trips WHERE shape_id IS NOT NULL),
model_trip AS (
    SELECT trip_id, route_id, service_id, trip_headsign, trip_short_name, {parse_integer("t.direction_id")} AS direction_id,
           block_id, {parse_integer("t.wheelchair_accessible")} AS wheelchair_accessible,
           {parse_integer("t.bikes_allowed")} AS bikes_allowed, shape_id
    FROM trips t
    WHERE trip_id IS NOT NULL AND route_id IN (SELECT route_id FROM model_route)
      AND service_id IN (SELECT service_id FROM model_service) AND {_optional_code("t.direction_id", 1)}
      AND {_optional_code("t.wheelchair_accessible", 2)} AND {_optional_code("t.bikes_allowed", 2)}
    {qualify_first_line("trip_id")}),
model_stop_time AS (
    SELECT trip_id, stop_sequence, stop_id, arrival_seconds, departure_seconds,
           {parse_integer("c.pickup_type")} AS pickup_type, {parse_integer("c.drop_off_type")} AS drop_off_type
    FROM clean_stop_times c
    WHERE trip_id IN (SELECT trip_id FROM model_trip) AND stop_id IN (SELECT stop_id FROM model_stop)
      AND stop_sequence > 0 AND {_optional_code("c.pickup_type", 3)} AND {_optional_code("c.drop_off_type", 3)}),
model_transfer AS (
    SELECT from_stop_id, to_stop_id, {parse_integer("t.transfer_type")} AS transfer_type,
           {parse_integer("t.min_transfer_time")} AS min_transfer_time
    FROM transfers t
    WHERE from_stop_id IN (SELECT stop_id FROM model_stop) AND to_stop_id IN (SELECT stop_id FROM model_stop)
      AND {parse_integer("t.transfer_type")} BETWEEN 0 AND 3
      AND (t.min_transfer_time IS NULL OR {parse_integer("t.min_transfer_time")} >= 0)
    {qualify_first_line("from_stop_id, to_stop_id, " + parse_integer("t.transfer_type"))})"""

_VIEWS = f"""
boardings AS (SELECT * FROM model_stop_time JOIN model_trip USING (trip_id) WHERE pickup_type IS DISTINCT FROM 1),
departures AS (SELECT * FROM boardings JOIN model_service_date USING (service_id) WHERE exception_type = 1),
stop_day_supply AS (
    SELECT service_date, stop_id, stop_name, count(*) AS planned_departures, count(DISTINCT route_id) AS route_count,
           min(departure_seconds) AS first_departure_seconds, max(departure_seconds) AS last_departure_seconds
    FROM departures JOIN model_stop USING (stop_id) GROUP BY ALL),
route_day_supply AS (
    SELECT service_date, route_id, coalesce(route_short_name, route_long_name) AS route_name,
           count(*) AS planned_departures, count(DISTINCT trip_id) AS trip_count,
           count(DISTINCT stop_id) AS served_stop_count
    FROM departures JOIN model_route USING (route_id) GROUP BY ALL),
stop_period_supply AS (
    SELECT service_date, stop_id, {period_of_hour("departure_seconds / 3600")} AS time_period, stop_name, coordinate_status,
           count(*) AS planned_departures, count(DISTINCT route_id) AS route_count,
           min(departure_seconds) AS first_departure_seconds, max(departure_seconds) AS last_departure_seconds
    FROM departures JOIN model_stop USING (stop_id) GROUP BY ALL)"""

MODEL = ",".join([STRIPPED_LINES, PERIODS, _CLEANING, _TABLES, _VIEWS])
