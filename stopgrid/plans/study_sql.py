"""DuckDB SQL queries for the default study's descriptive tables, based on one row per stop, date and period."""

from stopgrid.sources.feed_sql import parse_integer, build_query
from stopgrid.study_sql import INDICATORS, STUDY_CTES

DAILY_DEPARTURES = build_query(STUDY_CTES, select="SELECT * FROM daily_departures")
FEED_HORIZON = build_query(STUDY_CTES, select="SELECT * FROM feed_horizon")
SUPPLY_GRID = build_query(STUDY_CTES, select="SELECT * EXCLUDE (is_normal) FROM grid")
SUPPLY_PROFILE = build_query(STUDY_CTES, select="SELECT * FROM supply_profile")
STOP_SERVICE_LEVELS = build_query(
    STUDY_CTES, select="SELECT * EXCLUDE (total) FROM levels"
)

WEEKLY_MEAN_DEPARTURES = build_query(
    STUDY_CTES,
    "dated AS (SELECT date_trunc('week', service_date)::DATE + 6 AS week_ending, departures FROM daily_departures)",
    select="""
    SELECT week_ending, count(departures) AS day_count, avg(departures) AS mean_departures
    FROM (SELECT unnest(generate_series(min(week_ending), max(week_ending), INTERVAL 7 DAY))::DATE AS week_ending
          FROM dated)
    LEFT JOIN dated USING (week_ending) GROUP BY week_ending""",
)

STUDY_PERIMETER = build_query(
    STUDY_CTES,
    select=f"""
    SELECT (SELECT count(*) FROM stop_times) AS total_calls,
           (SELECT count(*) FROM stop_times WHERE {parse_integer("pickup_type")} = 1) AS no_pickup_calls,
           count(*) AS active_stops, count(*) FILTER (NOT regional) AS outside_stops,
           count(*) FILTER (NOT regional AND stop_id LIKE 'RAILZO%') AS outside_rail_stops,
           count(*) FILTER (lat = 0) AS zero_latitude_stops,
           (SELECT count(*) FROM grid) AS grid_rows, (SELECT avg((departures = 0)::INTEGER) FROM grid) AS zero_share
    FROM first_stops WHERE stop_id IN (SELECT stop_id FROM service_stop_departures)""",
)

NETWORK_SUPPLY_BREAKS = build_query(
    STUDY_CTES,
    select="""
    SELECT network, week_start, days AS working_days, total / days AS departures_per_day,
           lag(total / days) OVER weeks AS previous_per_day, departures_per_day / nullif(previous_per_day, 0) AS ratio,
           (10 * abs(per_60_days - lag(per_60_days) OVER weeks) > lag(per_60_days) OVER weeks) IS TRUE AS is_break
    FROM (SELECT split_part(stop_id, ':', 1) AS network, date_trunc('week', service_date)::DATE AS week_start,
                 count(DISTINCT service_date) AS days, sum(departures) AS total, total * 60 // days AS per_60_days
          FROM grid WHERE day_type = 'ouvre' AND is_normal GROUP BY 1, 2)
    WINDOW weeks AS (PARTITION BY network ORDER BY week_start)""",
)

SORTED_STOP_DAY_TOTALS = build_query(
    STUDY_CTES,
    select="""
    SELECT split_part(stop_id, ':', 1) AS network, day_type, list(total ORDER BY total) AS totals
    FROM (SELECT stop_id, service_date, day_type, sum(departures)::BIGINT AS total FROM grid GROUP BY ALL)
    GROUP BY ALL""",
)

NETWORK_SERVICE_LEVELS = build_query(
    STUDY_CTES,
    select=f"""
    SELECT network, row_number() OVER (ORDER BY count(*) DESC, network)::INTEGER AS position, {INDICATORS}
    FROM levels GROUP BY network""",
)

SERVICE_KPI_SLICES = build_query(
    STUDY_CTES,
    select=f"""
    SELECT 'all' AS slice, '*' AS network, 0 AS service_class, {INDICATORS}, 1::DOUBLE AS class_share
    FROM levels HAVING count(*) > 0
    UNION ALL SELECT 'network', network, 0, {INDICATORS}, 1 FROM levels GROUP BY network
    UNION ALL SELECT 'class', '*', service_class, {INDICATORS}, count(*) / sum(count(*)) OVER ()
    FROM levels GROUP BY service_class
    UNION ALL SELECT 'network_class', network, service_class, {INDICATORS},
                     count(*) / sum(count(*)) OVER (PARTITION BY network)
    FROM levels GROUP BY network, service_class""",
)

STATION_SERVICE_LEVELS = build_query(
    STUDY_CTES,
    select="""
    SELECT coalesce(parent.stop_id, l.stop_id) AS station_id, count(*) AS stop_count,
           count(*) FILTER (l.service_class = 1) AS low_stop_count, sum(l.departures_per_day) AS departures_per_day,
           sum(l.morning_peak_per_day) AS morning_peak_per_day,
           CASE WHEN sum(total) < 50 THEN 1 WHEN sum(total) < 200 THEN 2 WHEN sum(total) < 500 THEN 3 ELSE 4 END
               AS service_class
    FROM levels l JOIN first_stops own ON own.stop_id = l.stop_id
    LEFT JOIN first_stops parent ON parent.stop_id = own.parent_station GROUP BY 1""",
)

TERRITORY_COVERAGE = build_query(
    STUDY_CTES,
    select="""
    SELECT floor(8 * stop_lat)::INTEGER AS cell_row, floor(8 * stop_lon)::INTEGER AS cell_col, count(*) AS stop_count,
           count(DISTINCT network) AS network_count, sum(l.departures_per_day) AS departures_per_day,
           max(l.departures_per_day) AS best_stop_per_day, avg((service_class = 1)::INTEGER) AS share_under_5,
           max(service_class) = 1 AS under_served
    FROM levels l GROUP BY 1, 2""",
)

WALKABLE_SUPPLY = build_query(
    STUDY_CTES,
    select="""
    SELECT a.stop_id, a.departures_per_day, count(*) AS nearby_stop_count,
           max(b.departures_per_day) AS best_nearby_per_day, max(b.service_class) = 1 AS isolated
    FROM levels a JOIN levels b ON b.stop_lat BETWEEN a.stop_lat - 0.01 AND a.stop_lat + 0.01
    WHERE 2 * 6371000 * asin(sqrt(pow(sin(radians(b.stop_lat - a.stop_lat) / 2), 2) + cos(radians(a.stop_lat))
        * cos(radians(b.stop_lat)) * pow(sin(radians(b.stop_lon - a.stop_lon) / 2), 2))) <= 400
    GROUP BY ALL""",
)
