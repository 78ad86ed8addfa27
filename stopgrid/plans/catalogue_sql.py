"""The catalogue queries and the rules for stop edits in DuckDB SQL."""

from stopgrid.model_sql import MODEL
from stopgrid.sources.feed_sql import parse_double, build_query


def _pagination_sql(
    table: str, order: str, requests: list[tuple[str, str, int, int]]
) -> str:
    return " UNION ALL ".join(
        f"""
        (SELECT '{name}' AS request, row_number() OVER (ORDER BY {order}) AS position, *
         FROM {table} WHERE {condition} ORDER BY position LIMIT {limit} OFFSET {offset})"""
        for name, condition, limit, offset in requests
    )


_STOP_DAY_REQUESTS = [
    ("by_date", "service_date = '2025-05-13'", 1000, 0),
    ("by_stop", "stop_id = 'NAVIZEL:1'", 100, 10),
    ("by_both", "service_date = '2025-05-13' AND stop_id = 'NAVIZEL:1'", 100, 0),
]
STOP_DAY_LOOKUP = build_query(
    MODEL,
    select=_pagination_sql(
        "stop_day_supply", "service_date, stop_id", _STOP_DAY_REQUESTS
    ),
)

_SEARCHES = [
    ("station", "regexp_matches(stop_name, '[gG][aA][rR][eE]')", 1000, 0),
    (
        "school",
        "regexp_matches(stop_name, 'É[cC][oO][lL][eE]') AND coordinate_status = 'within_pdl_bbox'",
        100,
        0,
    ),
    ("percent", "contains(stop_name, '%')", 100, 0),
    ("outside", "coordinate_status = 'outside_pdl_bbox'", 100, 5),
]
SEARCH_STOPS = build_query(
    MODEL, select=_pagination_sql("model_stop", "stop_id", _SEARCHES)
)

ROUTE_CATALOGUE_PAGE = build_query(
    MODEL,
    select="""
    SELECT row_number() OVER (ORDER BY route_id) AS position, route_id, agency_id, route_short_name, route_long_name,
           route_type
    FROM model_route ORDER BY route_id LIMIT 100 OFFSET 5""",
)

STOP_LOOKUPS = build_query(
    MODEL,
    select="""
    SELECT DISTINCT request_id, s.stop_id IS NOT NULL AS found, r.stop_id, s.* EXCLUDE (stop_id)
    FROM stop_requests r LEFT JOIN model_stop s ON r.stop_id = s.stop_id WHERE http_method = 'GET'""",
)

# A recursive CTE replays each stop's requests in order, carrying the stop's state from one request to the next.
STOP_EDITS = f"""
edits AS (
    SELECT DISTINCT request_id, requested_at, http_method, stop_id,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS document
    FROM stop_requests WHERE http_method IN ('POST', 'PUT', 'PATCH', 'DELETE')),
members AS (
    SELECT request_id, name, text, CASE name
               WHEN 'stop_id' THEN http_method = 'POST' AND kind = 'VARCHAR' AND length(text) BETWEEN 1 AND 100
               WHEN 'stop_name' THEN kind = 'VARCHAR' AND length(text) BETWEEN 1 AND 255
               WHEN 'stop_lat' THEN {parse_double("text")} BETWEEN -90 AND 90
               WHEN 'stop_lon' THEN {parse_double("text")} BETWEEN -180 AND 180
               WHEN 'location_type' THEN {parse_double("text")} IN (0, 1, 2, 3, 4)
               WHEN 'wheelchair_boarding'
                   THEN {parse_double("text")} IN (0, 1, 2) OR (kind = 'NULL' AND http_method != 'PATCH')
               WHEN 'coordinate_status' THEN text IN ('within_pdl_bbox', 'outside_pdl_bbox', 'invalid_coordinate')
           END IS TRUE AS fine
    FROM (SELECT *, json_type(document, '/' || name) AS kind, json_extract_string(document, '/' || name) AS text
          FROM (SELECT *, unnest(json_keys(document)) AS name FROM edits WHERE http_method != 'DELETE'))),
checked_edits AS (
    SELECT request_id, requested_at, http_method, fields,
           if(http_method = 'POST', fields['stop_id'], stop_id) AS target,
           (target != '' AND (http_method = 'DELETE' OR document IS NOT NULL AND fine IS NOT FALSE AND (
               http_method = 'PATCH'
               OR list_has_all(map_keys(fields), ['stop_name', 'stop_lat', 'stop_lon', 'coordinate_status'])
           ))) IS TRUE AS valid
    FROM edits LEFT JOIN (SELECT request_id, bool_and(fine) AS fine, map_from_entries(list((name, text))) AS fields
                          FROM members GROUP BY request_id) USING (request_id)),
validated AS (
    SELECT request_id, http_method, valid, if(valid, target, NULL) AS target_id, fields['stop_name'] AS stop_name,
           fields['stop_lat']::DOUBLE AS stop_lat, fields['stop_lon']::DOUBLE AS stop_lon,
           coalesce(fields['location_type']::DOUBLE::INTEGER, if(valid AND http_method IN ('POST', 'PUT'), 0, NULL))
               AS location_type,
           fields['wheelchair_boarding']::DOUBLE::INTEGER AS wheelchair_boarding,
           fields['coordinate_status'] AS coordinate_status, requested_at
    FROM (SELECT * REPLACE (if(valid, fields, NULL) AS fields) FROM checked_edits)),
queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY requested_at, request_id) AS turn,
           target_id IN (SELECT stop_id FROM model_stop_time UNION ALL SELECT from_stop_id FROM model_transfer
                         UNION ALL SELECT to_stop_id FROM model_transfer) AS in_use
    FROM validated WHERE valid),
played AS (
    SELECT stop_id, 0::BIGINT AS turn, NULL::BIGINT AS request_id, NULL::VARCHAR AS outcome,
           stop_name IS NOT NULL AS present, stop_name, stop_lat, stop_lon, location_type, wheelchair_boarding,
           coordinate_status, NULL::BIGINT AS last_request_id
    FROM model_stop FULL JOIN (SELECT DISTINCT target_id AS stop_id FROM queue) USING (stop_id)
    UNION ALL
    SELECT p.stop_id, q.turn, q.request_id,
           CASE WHEN http_method = 'POST' THEN if(p.present, 'conflict', 'applied')
                WHEN NOT p.present THEN 'not_found'
                WHEN http_method = 'PATCH' AND concat(q.stop_name, q.stop_lat, q.stop_lon, q.location_type,
                                                      q.wheelchair_boarding, q.coordinate_status) = ''
                    THEN 'empty_patch'
                WHEN http_method = 'DELETE' AND in_use THEN 'referenced'
                ELSE 'applied' END AS result,
           if(result = 'applied', http_method != 'DELETE', p.present),
           if(result = 'applied', coalesce(q.stop_name, p.stop_name), p.stop_name),
           if(result = 'applied', coalesce(q.stop_lat, p.stop_lat), p.stop_lat),
           if(result = 'applied', coalesce(q.stop_lon, p.stop_lon), p.stop_lon),
           if(result = 'applied', coalesce(q.location_type, p.location_type), p.location_type),
           if(result = 'applied' AND (http_method != 'PATCH' OR q.wheelchair_boarding IS NOT NULL),
              q.wheelchair_boarding, p.wheelchair_boarding),
           if(result = 'applied', coalesce(q.coordinate_status, p.coordinate_status), p.coordinate_status),
           if(result = 'applied', q.request_id, p.last_request_id)
    FROM played p JOIN queue q ON q.target_id = p.stop_id AND q.turn = p.turn + 1),
maintained_stops AS (
    SELECT * EXCLUDE (turn, request_id, outcome, present) FROM played
    QUALIFY present AND turn = max(turn) OVER (PARTITION BY stop_id))"""

VALIDATE_STOP_REQUESTS = build_query(
    MODEL, STOP_EDITS, select="SELECT * EXCLUDE (requested_at) FROM validated"
)

STOP_REQUEST_OUTCOMES = build_query(
    MODEL,
    STOP_EDITS,
    select="""
    SELECT request_id, http_method, target_id, coalesce(outcome, 'invalid') AS outcome
    FROM validated LEFT JOIN played USING (request_id)""",
)
