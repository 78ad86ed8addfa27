"""The feed edition comparison queries in DuckDB SQL."""

from stopgrid.model_sql import MODEL
from stopgrid.sources.feed_sql import (
    STRIPPED_LINES,
    qualify_first_line,
    parse_integer,
    parse_double,
    on_next_edition,
    build_query,
)
from stopgrid.study_sql import STUDY_CTES

_DAILY = build_query(
    STUDY_CTES,
    select=f"""
    SELECT entity_kind, entity_id, service_date, count(*) AS departures
    FROM (SELECT service_id, unnest(['stop', 'route']) AS entity_kind, unnest([stop_id, route_id]) AS entity_id
          FROM stop_times JOIN first_trips USING (trip_id)
          WHERE stop_id IS NOT NULL AND {parse_integer("pickup_type")} IS DISTINCT FROM 1
            AND {parse_integer("split_part(departure_time, ':', 1)")} >= 0)
    JOIN active_days USING (service_id) WHERE entity_id IS NOT NULL GROUP BY ALL""",
)
_HORIZON = build_query(
    STUDY_CTES, select="SELECT first_full_date, last_full_date FROM feed_horizon"
)

FEED_VERSION_CHANGES = f"""
WITH horizons AS (FROM ({_HORIZON}) UNION ALL FROM ({on_next_edition(_HORIZON)})),
days AS (
    SELECT entity_kind, entity_id, coalesce(a.departures, 0) AS was, coalesce(b.departures, 0) AS now
    FROM ({_DAILY}) a FULL JOIN ({on_next_edition(_DAILY)}) b USING (entity_kind, entity_id, service_date)
    WHERE service_date >= (SELECT max(first_full_date) FROM horizons)
      AND service_date <= (SELECT min(last_full_date) FROM horizons))
SELECT entity_kind, entity_id, sum(was)::BIGINT AS departures_before, sum(now)::BIGINT AS departures_after,
       departures_after - departures_before AS delta, count(*) FILTER (now > was) AS days_gained,
       count(*) FILTER (now < was) AS days_lost,
       CASE WHEN departures_before = 0 THEN 'new' WHEN departures_after = 0 THEN 'withdrawn'
            ELSE ['loss', 'shifted', 'gain'][sign(delta) + 2] END AS change_kind
FROM days GROUP BY 1, 2 HAVING bool_or(was != now)"""

_DECLARED_STOPS = build_query(
    STRIPPED_LINES,
    select=f"""
    SELECT stop_id, stop_name, {parse_double("stop_lat")} AS lat, {parse_double("stop_lon")} AS lon,
           (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) IS TRUE AS placed
    FROM stops WHERE stop_id IS NOT NULL {qualify_first_line("stop_id")}""",
)

STOP_CHANGES = f"""
WITH a AS ({_DECLARED_STOPS}), b AS ({on_next_edition(_DECLARED_STOPS)}),
kept AS (
    SELECT stop_id, a.stop_name AS was, b.stop_name AS now, a.placed AS was_placed, b.placed,
           if(a.placed AND b.placed, 2 * 6371000 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
              + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))), NULL) AS metres
    FROM a JOIN b USING (stop_id))
SELECT stop_id, 'moved' AS change_kind, was AS name_before, now AS name_after, metres AS distance_metres
FROM kept WHERE metres > 20
UNION ALL SELECT stop_id, 'renamed', was, now, metres FROM kept WHERE was IS DISTINCT FROM now
UNION ALL SELECT stop_id, 'position_lost', was, now, NULL FROM kept WHERE was_placed AND NOT placed
UNION ALL SELECT stop_id, 'position_gained', was, now, NULL FROM kept WHERE placed AND NOT was_placed
UNION ALL SELECT stop_id, 'removed', stop_name, NULL, NULL FROM a ANTI JOIN b USING (stop_id)
UNION ALL SELECT stop_id, 'added', NULL, stop_name, NULL FROM b ANTI JOIN a USING (stop_id)"""

_DUPLICATED_TRIPS = build_query(
    MODEL,
    """
    timetables AS (
        SELECT trip_id, list((stop_id, arrival_seconds, departure_seconds) ORDER BY stop_sequence) AS timetable,
               count(*) FILTER (pickup_type IS DISTINCT FROM 1) AS surplus_departures
        FROM model_stop_time GROUP BY trip_id HAVING count(*) > 1)""",
    select="""
    SELECT service_date, trip_id, route_id, min(trip_id) OVER same AS original_trip_id,
           count(*) OVER same AS group_size, surplus_departures
    FROM timetables JOIN model_trip USING (trip_id) JOIN model_service_date USING (service_id) WHERE exception_type = 1
    WINDOW same AS (PARTITION BY service_date, route_id, timetable) QUALIFY trip_id != original_trip_id""",
)
DUPLICATED_TRIPS = on_next_edition(_DUPLICATED_TRIPS)
