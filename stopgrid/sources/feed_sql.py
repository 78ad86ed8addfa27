"""DuckDB SQL for the raw inputs: value parsers, and CTEs for trimmed rows and parsed files.

The ``_sql`` modules are reference implementations that favor simplicity over scalability. They share no logic
with the Spark code, so the tests can use them as an independent oracle.
"""

from __future__ import annotations


def build_query(*ctes: str, select: str) -> str:
    """Combine groups of CTEs and a final SELECT into one statement. Unused CTEs are not evaluated."""
    return f"WITH RECURSIVE {', '.join(ctes)}\n{select}"


def strip(expr: str) -> str:
    return rf"nullif(regexp_replace({expr}, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '')"


def parse_integer(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[-+]?[0-9]{{1,9}}') THEN try_cast({expr} AS INTEGER) END)"


def parse_double(expr: str) -> str:
    pattern = r"NaN|[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END)"


def parse_seconds(expr: str) -> str:
    hour, minute, second = (
        f"try_cast(split_part({expr}, ':', {part}) AS INTEGER)" for part in (1, 2, 3)
    )
    return f"""(CASE WHEN regexp_full_match({expr}, '[0-9]{{1,4}}(:[0-9]{{1,2}}){{2}}')
        AND {minute} < 60 AND {second} < 60 THEN {hour} * 3600 + {minute} * 60 + {second} END)"""


def day(expr: str) -> str:
    return f"""(CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') AND {expr} >= '1900'
        THEN try_strptime({expr}, '%Y%m%d')::DATE END)"""


def period_of_hour(hour: str) -> str:
    return f"""(CASE WHEN {hour} < 6 THEN 'night' WHEN {hour} < 9 THEN 'morning_peak' WHEN {hour} < 12 THEN 'morning'
        WHEN {hour} < 14 THEN 'midday' WHEN {hour} < 17 THEN 'afternoon' WHEN {hour} < 20 THEN 'evening_peak'
        ELSE 'night_service' END)"""


def qualify_first_line(key: str) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY line_no) = 1"


FILES = (
    "agency",
    "feed_info",
    "routes",
    "stops",
    "calendar_dates",
    "trips",
    "stop_times",
    "shapes",
    "transfers",
)

STRIPPED_LINES = ",\n".join(
    f"{name} AS (SELECT line_no, {strip('COLUMNS(* EXCLUDE (line_no))')} FROM gtfs_{name})"
    for name in FILES
)

# Tables replaced by the next edition, mapped to null placeholders for the base-edition columns they lack.
_NEXT_EDITION = {
    "stops": "",
    "calendar_dates": "",
    "trips": "NULL::VARCHAR AS block_id, NULL::VARCHAR AS bikes_allowed",
    "stop_times": "",
}


def on_next_edition(sql: str) -> str:
    """Rewrite a query to read from the next edition's tables."""
    for name, missing_columns in _NEXT_EDITION.items():
        sql = sql.replace(
            f"FROM gtfs_{name})",
            f"FROM (SELECT *, {missing_columns} FROM next_{name}))",
        )
    return sql


PERIODS = """
periods(time_period, period_order, hours) AS (
    VALUES ('night', 1, 6), ('morning_peak', 2, 3), ('morning', 3, 3), ('midday', 4, 2), ('afternoon', 5, 3),
           ('evening_peak', 6, 3), ('night_service', 7, 4))"""

_CONTENT = r"regexp_replace(content, '^\x{FEFF}', '')"
_UNQUOTED = """CASE WHEN cell LIKE '"%",' THEN replace(cell[2:-3], '""', '"') ELSE cell[1:-2] END"""

DELIVERIES = rf"""
file_kinds(base_name, required, optional) AS (
    VALUES ('stop_times.txt', ['trip_id', 'arrival_time', 'departure_time', 'stop_id', 'stop_sequence'],
            ['pickup_type', 'drop_off_type', 'stop_headsign', 'shape_dist_traveled', 'timepoint']),
           ('calendar_dates.txt', ['service_id', 'date', 'exception_type'], [])),
file_lines AS (
    SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS record_no
    FROM (SELECT file_id, regexp_extract_all({_CONTENT}, '(?:"[^"]*"|[^\r\n])+') AS records FROM feed_files)),
file_cells AS (
    SELECT file_id, record_no,
           [{strip(_UNQUOTED)} FOR cell IN regexp_extract_all(record || ',', '(?:"[^"]*"|[^,])*,')] AS cells
    FROM file_lines),
checked_files AS (
    SELECT f.*, h.cells AS header,
           CASE WHEN k.required IS NULL THEN 'unknown_file'
                WHEN h.cells IS NULL THEN 'empty'
                WHEN NOT list_has_all(h.cells, k.required) THEN 'missing_column'
                WHEN list_unique(h.cells) < len(h.cells) OR NOT list_has_all(k.required || k.optional, h.cells)
                    THEN 'unknown_column'
                ELSE 'ok' END AS status
    FROM (SELECT *, string_split(file_name, '/')[-1] AS base_name FROM feed_files) f
    LEFT JOIN file_kinds k USING (base_name)
    LEFT JOIN (SELECT * FROM file_cells WHERE record_no = 0) h USING (file_id)),
delivered_records AS (
    SELECT file_id, base_name, received_at, record_no, header, cells, len(cells) != len(header) AS ragged
    FROM checked_files JOIN file_cells USING (file_id) WHERE status = 'ok' AND record_no > 0),
counted_files AS (
    SELECT f.*, if(status = 'ok', coalesce(records, 0), NULL) AS record_count,
           if(status = 'ok', coalesce(ragged, 0), NULL) AS ragged_count
    FROM checked_files f
    LEFT JOIN (SELECT file_id, count(*) AS records, count(*) FILTER (ragged) AS ragged
               FROM delivered_records GROUP BY file_id) USING (file_id))"""


def cell_by_name(name: str, cells: str = "cells", header: str = "header") -> str:
    return f"{cells}[list_position({header}, '{name}')]"


WEATHER = rf"""
weather_cells AS (
    SELECT file_id, line_no, [{strip("cell")} FOR cell IN string_split(line, ',')] AS cells
    FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
          FROM (SELECT file_id, string_split_regex({_CONTENT}, '\r?\n') AS lines FROM weather_files))),
weather_places AS (
    SELECT file_id, if(lat BETWEEN -90 AND 90, lat, NULL) AS latitude,
           if(lon BETWEEN -180 AND 180, lon, NULL) AS longitude, timezone
    FROM (SELECT file_id, {parse_double(cell_by_name("latitude", "v.cells", "n.cells"))} AS lat,
                 {parse_double(cell_by_name("longitude", "v.cells", "n.cells"))} AS lon,
                 {cell_by_name("timezone", "v.cells", "n.cells")} AS timezone
          FROM weather_cells n JOIN weather_cells v USING (file_id) WHERE n.line_no = 1 AND v.line_no = 2)),
weather_headers AS (
    SELECT file_id, line_no AS header_no, cells AS header FROM weather_cells WHERE cells[1] = 'time'
    {qualify_first_line("file_id")}),
weather_lines AS (
    SELECT file_id, line_no, cells[1] AS observed_at, {parse_double(cell_by_name("temperature_2m (°C)"))} AS temperature_c
    FROM weather_cells JOIN weather_headers USING (file_id) WHERE line_no > header_no AND cells[1] IS NOT NULL),
weather_observation AS (
    SELECT latitude, longitude, observed_at, temperature_c, timezone, file_id
    FROM weather_lines JOIN weather_places USING (file_id) JOIN weather_files USING (file_id)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND timezone IS NOT NULL AND isfinite(temperature_c)
      AND regexp_full_match(observed_at, '\d\d\d\d-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d')
      AND {day("replace(observed_at[1:10], '-', '')")} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude, observed_at
                               ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1)"""
