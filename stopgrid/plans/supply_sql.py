"""DuckDB SQL versions of the supply queries, computed from one row per departure."""

from stopgrid.model_sql import MODEL
from stopgrid.sources.feed_sql import (
    WEATHER,
    qualify_first_line,
    parse_integer,
    parse_double,
    period_of_hour,
    build_query,
)
from stopgrid.study_sql import STUDY_CTES

STOP_DAY_SUPPLY = build_query(MODEL, select="SELECT * FROM stop_day_supply")
ROUTE_DAY_SUPPLY = build_query(MODEL, select="SELECT * FROM route_day_supply")
STOP_PERIOD_SUPPLY = build_query(MODEL, select="SELECT * FROM stop_period_supply")

LEAST_SERVED_STOP_DAYS = build_query(
    MODEL,
    select="""
    SELECT row_number() OVER (ORDER BY planned_departures, service_date, stop_id)::INTEGER AS position,
           service_date, stop_id, stop_name, planned_departures, route_count
    FROM stop_day_supply QUALIFY position <= 20""",
)

BUSIEST_ROUTE_DAYS = build_query(
    MODEL,
    select="""
    SELECT row_number() OVER (ORDER BY planned_departures DESC, service_date, route_id)::INTEGER AS position,
           service_date, route_id, route_name, planned_departures, served_stop_count
    FROM route_day_supply QUALIFY position <= 20""",
)

LOWEST_AVERAGE_OFFER = build_query(
    MODEL,
    select="""
    SELECT row_number() OVER (ORDER BY average_departures, stop_id, time_period)::INTEGER AS position, *
    FROM (SELECT stop_id, stop_name, coordinate_status, time_period,
                 ((1000 * sum(planned_departures) // count(*) + 5) // 10) / 100 AS average_departures
          FROM stop_period_supply GROUP BY ALL)
    QUALIFY position <= 20""",
)

CORRELATION = """
pairs AS (SELECT route_count, planned_departures, count(*) AS observation_count FROM stop_period_supply GROUP BY ALL),
ranked_pairs AS (
    SELECT route_count, planned_departures,
           rank() OVER (ORDER BY route_count) + (count(*) OVER (PARTITION BY route_count) - 1) / 2 AS x,
           rank() OVER (ORDER BY planned_departures) + (count(*) OVER (PARTITION BY planned_departures) - 1) / 2 AS y
    FROM pairs),
correlation AS (
    SELECT nullif(corr(route_count, planned_departures), 'NaN') AS pearson,
           nullif(corr(x, y), 'NaN') AS spearman_grouped, count(*) AS observation_count
    FROM stop_period_supply JOIN ranked_pairs USING (route_count, planned_departures))"""

ROUTE_DEPARTURE_COUNTS = build_query(MODEL, CORRELATION, select="SELECT * FROM pairs")
ROUTE_DEPARTURE_CORRELATION = build_query(
    MODEL, CORRELATION, select="SELECT * FROM correlation"
)

SUPPLY_BY_MODE = build_query(
    MODEL,
    select="""
    SELECT service_date, agency_id, route_type, count(*) AS planned_departures, count(DISTINCT route_id) AS route_count,
           count(DISTINCT trip_id) AS trip_count, count(DISTINCT stop_id) AS stop_count,
           count(*) FILTER (wheelchair_accessible = 1 AND wheelchair_boarding = 1) AS accessible_departures
    FROM departures JOIN model_route USING (route_id) JOIN model_stop USING (stop_id) GROUP BY ALL""",
)

STOP_SERVICE_GAPS = build_query(
    MODEL,
    select="""
    SELECT service_date, stop_id, count(*) AS departure_times, max(moment) - min(moment) AS span_seconds,
           max(gap) AS longest_gap_seconds,
           first(moment ORDER BY gap DESC, moment) FILTER (gap IS NOT NULL) AS gap_start_seconds,
           avg(gap) AS mean_gap_seconds
    FROM (SELECT *, lead(moment) OVER (PARTITION BY service_date, stop_id ORDER BY moment) - moment AS gap
          FROM (SELECT DISTINCT service_date, stop_id, departure_seconds AS moment FROM departures))
    GROUP BY service_date, stop_id""",
)

EXACT_DAILY_COVERAGE = build_query(
    MODEL,
    select="""
    SELECT service_date, count(*) AS planned_departures, count(DISTINCT stop_id) AS stops,
           count(DISTINCT route_id) AS routes, count(DISTINCT trip_id) AS trips
    FROM departures GROUP BY service_date""",
)

SUPPLY_RECONCILIATION = build_query(
    STUDY_CTES,
    select="""
    SELECT service_date, coalesce(d.departures, 0) AS raw_departures, coalesce(kept, 0) AS model_departures,
           raw_departures - model_departures AS difference, model_departures / nullif(raw_departures, 0) AS kept_share
    FROM daily_departures d
    FULL JOIN (SELECT service_date, count(*) AS kept FROM departures GROUP BY service_date) USING (service_date)""",
)

SUPPLY_WITH_WEATHER = build_query(
    MODEL,
    WEATHER,
    select="""
    SELECT *, service_date IN (SELECT service_date FROM model_service_date WHERE exception_type = 1) AS has_service,
           (SELECT count(*) FROM departures d WHERE d.service_date = w.service_date) AS planned_departures
    FROM (SELECT observed_at[1:10]::DATE AS service_date, count(DISTINCT (latitude, longitude)) AS place_count,
                 count(*) AS observation_count, min(temperature_c) AS min_temperature,
                 avg(temperature_c) AS mean_temperature, max(temperature_c) AS max_temperature
          FROM weather_observation GROUP BY 1) w""",
)

ROUTE_VEHICLE_KM = build_query(
    MODEL,
    f"""
    points AS (
        SELECT shape_id, place, radians(lat) AS lat, radians(lon) AS lon
        FROM (SELECT line_no, shape_id, {parse_integer("shape_pt_sequence")} AS place, {parse_double("shape_pt_lat")} AS lat,
                     {parse_double("shape_pt_lon")} AS lon FROM shapes) p
        WHERE shape_id IS NOT NULL AND place IS NOT NULL AND p.lat BETWEEN -90 AND 90 AND p.lon BETWEEN -180 AND 180
        {qualify_first_line("shape_id, place")}),
    lengths AS (
        SELECT shape_id, sum(2 * 6371 * asin(sqrt(
                   pow(sin((lat - lat0) / 2), 2) + cos(lat) * cos(lat0) * pow(sin((lon - lon0) / 2), 2)))) AS km
        FROM (SELECT *, lag(lat) OVER along AS lat0, lag(lon) OVER along AS lon0
              FROM points WINDOW along AS (PARTITION BY shape_id ORDER BY place))
        GROUP BY shape_id)""",
    select="""
    SELECT service_date, route_id, count(*) AS trip_count, count(km) AS measured_trips,
           coalesce(sum(km), 0) AS vehicle_km
    FROM model_trip JOIN model_service_date USING (service_id) LEFT JOIN lengths USING (shape_id)
    WHERE exception_type = 1 GROUP BY ALL""",
)

_TRIP_RUNS = """
runs AS (
    SELECT * FROM (SELECT trip_id, min(departure_seconds) AS leaves, max(arrival_seconds) AS arrives
                   FROM model_stop_time GROUP BY trip_id)
    JOIN model_trip USING (trip_id) JOIN model_route USING (route_id) JOIN model_service_date USING (service_id)
    WHERE exception_type = 1)"""

ROUTE_HEADWAYS = build_query(
    MODEL,
    _TRIP_RUNS,
    select=f"""
    SELECT service_date, route_id, direction_id, time_period, count(*) AS trip_count,
           avg(wait) AS mean_headway_seconds, avg(arrives - leaves) FILTER (arrives > leaves) AS mean_trip_seconds,
           count(*) FILTER (arrives <= leaves) AS untimed_trips
    FROM (SELECT *, leaves - lag(leaves) OVER (PARTITION BY service_date, route_id, direction_id, time_period
                                               ORDER BY leaves) AS wait
          FROM (SELECT *, {period_of_hour("leaves / 3600")} AS time_period FROM runs))
    GROUP BY ALL""",
)

PEAK_VEHICLES = build_query(
    MODEL,
    _TRIP_RUNS,
    select="""
    SELECT a.service_date, a.agency_id, a.route_type, count(b.trip_id) AS vehicles, a.leaves AS peak_seconds,
           untimed_trips
    FROM (SELECT DISTINCT service_date, agency_id, route_type, leaves, count(*) FILTER (arrives <= leaves)
              OVER (PARTITION BY service_date, agency_id, route_type) AS untimed_trips FROM runs) a
    LEFT JOIN runs b ON a.service_date = b.service_date AND a.agency_id = b.agency_id AND a.route_type = b.route_type
        AND b.leaves <= a.leaves AND a.leaves < b.arrives
    GROUP BY 1, 2, 3, a.leaves, untimed_trips
    QUALIFY row_number() OVER (PARTITION BY a.service_date, a.agency_id, a.route_type
                               ORDER BY vehicles DESC, peak_seconds) = 1""",
)

BLOCK_CONFLICTS = build_query(
    MODEL,
    _TRIP_RUNS,
    select="""
    SELECT service_date, block_id, a.trip_id, a.leaves AS start_seconds, b.trip_id AS earlier_trip_id,
           least(a.arrives, b.arrives) - a.leaves AS overlap_seconds
    FROM runs a JOIN runs b USING (service_date, block_id)
    WHERE (b.leaves, b.trip_id) < (a.leaves, a.trip_id) AND overlap_seconds > 0
    QUALIFY row_number() OVER (PARTITION BY service_date, a.trip_id ORDER BY b.arrives DESC, b.trip_id DESC) = 1""",
)
