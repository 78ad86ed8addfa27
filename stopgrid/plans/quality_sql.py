"""DuckDB SQL queries for the feed's data quality checks."""

from stopgrid.model_sql import MODEL
from stopgrid.sources.feed_sql import (
    DELIVERIES,
    WEATHER,
    day,
    parse_integer,
    parse_double,
    parse_seconds,
    build_query,
)

_KEYS = {
    "agency": "agency_id",
    "routes": "route_id",
    "stops": "stop_id",
    "trips": "trip_id",
    "calendar_dates": "service_id || '|' || date",
    "stop_times": "trip_id || '|' || stop_sequence",
    "shapes": "shape_id || '|' || shape_pt_sequence",
    "transfers": "from_stop_id || '|' || to_stop_id || '|' || transfer_type",
}
DUPLICATE_KEYS = build_query(
    MODEL,
    select=" UNION ALL ".join(
        f"""
        SELECT 'gtfs_{table}' AS table_name, {key} AS key_text, sum(copies)::BIGINT AS line_count,
               count(*) AS version_count, min(first_line) AS first_line_no
        FROM (SELECT * EXCLUDE (line_no), count(*) AS copies, min(line_no) AS first_line FROM {table} GROUP BY ALL)
        WHERE key_text IS NOT NULL GROUP BY key_text HAVING line_count > 1"""
        for table, key in _KEYS.items()
    ),
)

_NOT_NULL = {
    "agency": "agency_id agency_name agency_timezone",
    "routes": "route_id agency_id route_long_name route_type",
    "stops": "stop_id stop_name stop_lat stop_lon",
    "calendar_dates": "service_id date exception_type",
    "trips": "trip_id route_id service_id",
    "stop_times": "trip_id stop_id stop_sequence arrival_time departure_time",
    "transfers": "from_stop_id to_stop_id transfer_type",
}
_INTEGER_DOMAINS = [
    ("routes", "route_type", "IN (0, 2, 3, 4)"),
    ("stops", "location_type", "BETWEEN 0 AND 4"),
    ("stops", "wheelchair_boarding", "BETWEEN 0 AND 2"),
    ("calendar_dates", "exception_type", "BETWEEN 1 AND 2"),
    ("trips", "direction_id", "BETWEEN 0 AND 1"),
    ("trips", "wheelchair_accessible", "BETWEEN 0 AND 2"),
    ("trips", "bikes_allowed", "BETWEEN 0 AND 2"),
    ("stop_times", "stop_sequence", "> 0"),
    ("stop_times", "pickup_type", "BETWEEN 0 AND 3"),
    ("stop_times", "drop_off_type", "BETWEEN 0 AND 3"),
    ("transfers", "transfer_type", "BETWEEN 0 AND 3"),
    ("transfers", "min_transfer_time", ">= 0"),
]
_DOMAINS = [
    *(
        (table, column, f"{parse_integer(column)} {check}")
        for table, column, check in _INTEGER_DOMAINS
    ),
    ("stops", "stop_lat", f"{parse_double('stop_lat')} BETWEEN -90 AND 90"),
    ("stops", "stop_lon", f"{parse_double('stop_lon')} BETWEEN -180 AND 180"),
    ("calendar_dates", "date", f"{day('date')} IS NOT NULL"),
    ("stop_times", "arrival_time", f"{parse_seconds('arrival_time')} IS NOT NULL"),
    (
        "stop_times",
        "departure_time",
        f"{parse_seconds('departure_time')} >= coalesce({parse_seconds('arrival_time')}, 0)",
    ),
]
_RULES = [
    *(
        (table, column, "not_null", f"{column} IS NULL")
        for table in _NOT_NULL
        for column in _NOT_NULL[table].split()
    ),
    *(
        (table, column, "domain", f"{column} IS NOT NULL AND ({check}) IS NOT TRUE")
        for table, column, check in _DOMAINS
    ),
]
CONSTRAINT_VIOLATIONS = build_query(
    MODEL,
    select=" UNION ALL ".join(
        f"""
        SELECT 'gtfs_{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, count(*) AS violations
        FROM {table} WHERE {violation_predicate}"""
        for table, column, rule, violation_predicate in _RULES
    ),
)

_FOREIGN_KEYS = [
    ("route_agency", "routes.agency_id", "agency.agency_id"),
    ("trip_route", "trips.route_id", "routes.route_id"),
    ("trip_service", "trips.service_id", "calendar_dates.service_id"),
    ("trip_shape", "trips.shape_id", "shapes.shape_id"),
    ("stop_time_trip", "stop_times.trip_id", "trips.trip_id"),
    ("stop_time_stop", "stop_times.stop_id", "stops.stop_id"),
    ("transfer_from_stop", "transfers.from_stop_id", "stops.stop_id"),
    ("transfer_to_stop", "transfers.to_stop_id", "stops.stop_id"),
]
ORPHAN_REFERENCES = build_query(
    MODEL,
    select=" UNION ALL ".join(
        f"""
        SELECT 'orphan_{name}' AS check_name, {child} AS missing_id, count(*) AS child_rows
        FROM {child.split(".")[0]} ANTI JOIN {parent.split(".")[0]} ON {child} = {parent}
        WHERE {child} IS NOT NULL GROUP BY {child}"""
        for name, child, parent in _FOREIGN_KEYS
    ),
)

CLEAN_STOPS = build_query(MODEL, select="SELECT * FROM clean_stops")
CLEAN_STOP_TIMES = build_query(MODEL, select="SELECT * FROM clean_stop_times")

TRIP_COVERAGE = build_query(
    MODEL,
    select="""
    SELECT trip_id, count(s.line_no) AS lines_read, count(s.line_no) FILTER (reject_reason IS NULL) AS lines_accepted,
           CASE lines_accepted WHEN 0 THEN 'no_stop_times' WHEN 1 THEN 'single_stop' ELSE 'ok' END AS coverage
    FROM first_trips LEFT JOIN screened_stop_times s USING (trip_id) GROUP BY trip_id""",
)

# Maps each model table to its raw table, deduplication key, columns in validation order and foreign keys.
_LOAD_SPECS = {
    "agency": ("agency", "agency_id", "agency_id agency_name agency_timezone", {}),
    "route": (
        "routes",
        "route_id",
        "route_id agency_id route_long_name route_type",
        {"agency_id": "agency"},
    ),
    "stop": (
        "stops",
        "stop_id",
        "stop_id stop_name stop_lat stop_lon location_type wheelchair_boarding",
        {},
    ),
    "service_date": (
        "calendar_dates",
        "service_id, date",
        "service_id date exception_type",
        {},
    ),
    "trip": (
        "trips",
        "trip_id",
        "trip_id route_id service_id direction_id wheelchair_accessible bikes_allowed",
        {"route_id": "route", "service_id": "service"},
    ),
    "transfer": (
        "transfers",
        f"from_stop_id, to_stop_id, {parse_integer('transfer_type')}",
        "from_stop_id to_stop_id transfer_type min_transfer_time",
        {"from_stop_id": "stop", "to_stop_id": "stop"},
    ),
    "stop_time": (
        "stop_times",
        "line_no",
        "stop_sequence pickup_type drop_off_type",
        {"trip_id": "trip", "stop_id": "stop"},
    ),
}


def _dropped_lines_sql(
    model_table: str,
    raw_table: str,
    key: str,
    columns: str,
    foreign_keys: dict[str, str],
) -> str:
    cases = [
        f"WHEN {violation_predicate} THEN '{rule}:{column}'"
        for column in columns.split()
        for rule_table, rule_column, rule, violation_predicate in _RULES
        if (rule_table, rule_column) == (raw_table, column)
    ]
    cases += [
        f"WHEN {column} NOT IN (SELECT {parent}_id FROM model_{parent}) THEN 'foreign_key:{column}'"
        for column, parent in foreign_keys.items()
    ]
    from_clause = (
        "stop_times SEMI JOIN clean_stop_times USING (line_no)"
        if raw_table == "stop_times"
        else raw_table
    )
    return f"""
    SELECT '{model_table}' AS table_name, line_no, coalesce(fault, 'duplicate_key') AS reject_reason
    FROM (SELECT *, CASE {" ".join(cases)} END AS fault FROM {from_clause})
    QUALIFY fault IS NOT NULL OR row_number() OVER (PARTITION BY fault, {key} ORDER BY line_no) > 1"""


_REJECTED = "SELECT 'stop_time', line_no, reject_reason FROM screened_stop_times WHERE reject_reason IS NOT NULL"
DROPPED_LINES = build_query(
    MODEL,
    select=" UNION ALL ".join(
        [
            *(_dropped_lines_sql(name, *spec) for name, spec in _LOAD_SPECS.items()),
            _REJECTED,
        ]
    ),
)


def _unused_entries_sql(
    table: str, key: str, name_expr: str, child_table: str, predicate: str = "true"
) -> str:
    return f"""
    SELECT 'gtfs_{table}' AS table_name, {key} AS entry_id, {name_expr} AS entry_name,
           count(*) OVER (PARTITION BY {key}) AS line_count, line_no AS first_line_no
    FROM {table} ANTI JOIN {child_table} USING ({key}) WHERE {key} IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY {key}) AND ({predicate})"""


_UNUSED = (
    _unused_entries_sql("agency", "agency_id", "agency_name", "routes"),
    _unused_entries_sql("routes", "route_id", "route_long_name", "trips"),
    _unused_entries_sql("calendar_dates", "service_id", "NULL", "trips"),
    _unused_entries_sql("shapes", "shape_id", "NULL", "trips"),
    _unused_entries_sql(
        "stops",
        "stop_id",
        "stop_name",
        "stop_times",
        f"location_type IS NULL OR {parse_integer('location_type')} = 0",
    ),
)
UNUSED_FEED_ENTRIES = build_query(MODEL, select=" UNION ALL ".join(_UNUSED))

FEED_HEADER_PROFILE = build_query(
    DELIVERIES,
    select="""
    SELECT file_id, column_no::INTEGER AS column_no, column_name,
           list_contains(required || optional, column_name) IS TRUE AS is_known, count(record_no) AS record_count,
           count(*) FILTER (len(cells) > width) AS surplus_count,
           count(record_no) - count(cells[column_no]) AS blank_count,
           count(DISTINCT cells[column_no]) AS distinct_count,
           min(cells[column_no]) AS min_value, max(cells[column_no]) AS max_value
    FROM (SELECT file_id, base_name, len(header) AS width, unnest(header) AS column_name,
                 generate_subscripts(header, 1) AS column_no FROM checked_files)
    JOIN file_kinds USING (base_name) LEFT JOIN (SELECT * FROM file_cells WHERE record_no > 0) USING (file_id)
    GROUP BY 1, 2, 3, 4""",
)

IMPLAUSIBLE_HOPS = build_query(
    MODEL,
    select="""
    SELECT * EXCLUDE (route_type), if(hop_seconds < 0, 'time_travel', 'too_fast') AS problem
    FROM (SELECT route_id, route_type, trip_id, stop_sequence, lag(stop_id) OVER along AS from_stop_id,
                 stop_id AS to_stop_id, arrival_seconds - lag(departure_seconds) OVER along AS hop_seconds,
                 2 * 6371 * asin(sqrt(pow(sin(radians(stop_lat - lag(stop_lat) OVER along) / 2), 2)
                     + cos(radians(stop_lat)) * cos(radians(lag(stop_lat) OVER along))
                     * pow(sin(radians(stop_lon - lag(stop_lon) OVER along) / 2), 2))) AS hop_km
          FROM model_stop_time JOIN model_stop USING (stop_id) JOIN model_trip USING (trip_id)
          JOIN model_route USING (route_id) WINDOW along AS (PARTITION BY trip_id ORDER BY stop_sequence))
    WHERE hop_seconds < 0 OR hop_km * 3600 / (hop_seconds + 60)
        > CASE route_type WHEN 0 THEN 100 WHEN 2 THEN 350 WHEN 3 THEN 150 ELSE 80 END""",
)

FEED_FILE_MANIFEST = build_query(
    DELIVERIES,
    select="""
    SELECT file_id, base_name, strlen(content) AS byte_count, sha256(content) AS sha256,
           content IS NOT NULL AND row_number() OVER (PARTITION BY content ORDER BY received_at, file_id) > 1 AS resent,
           status, record_count, ragged_count
    FROM counted_files""",
)

WEATHER_FILE_PROFILE = build_query(
    WEATHER,
    select="""
    SELECT file_id, latitude, longitude, timezone, header_no IS NOT NULL AS has_observation_header,
           count(line_no) AS observation_count
    FROM weather_files LEFT JOIN weather_places USING (file_id) LEFT JOIN weather_headers USING (file_id)
    LEFT JOIN weather_lines USING (file_id) GROUP BY ALL""",
)
