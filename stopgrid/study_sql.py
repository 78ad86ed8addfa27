"""DuckDB SQL CTEs for the default study's tables, built on top of the model CTEs."""

from stopgrid.model_sql import MODEL
from stopgrid.sources.feed_sql import (
    day,
    qualify_first_line,
    parse_integer,
    parse_double,
    period_of_hour,
)

_HOUR = parse_integer("split_part(departure_time, ':', 1)")

_GRID_CTES = f"""
service_stop_departures AS (
    SELECT service_id, stop_id, {period_of_hour("hour")} AS time_period, count(*) AS departures
    FROM (SELECT *, {_HOUR} AS hour FROM stop_times) JOIN first_trips USING (trip_id)
    WHERE service_id IS NOT NULL AND stop_id IS NOT NULL AND {parse_integer("pickup_type")} IS DISTINCT FROM 1 AND hour >= 0
    GROUP BY ALL),
active_days AS (
    SELECT DISTINCT service_id, {day("c.date")} AS service_date FROM calendar_dates c
    WHERE {parse_integer("exception_type")} = 1 AND service_id IS NOT NULL AND service_date IS NOT NULL),
daily_departures AS (
    SELECT service_date, sum(departures)::BIGINT AS departures,
           service_date BETWEEN '2025-04-07' AND '2025-06-29' AS in_window
    FROM service_stop_departures JOIN active_days USING (service_id) GROUP BY service_date),
first_stops AS (
    SELECT stop_id, stop_name, {parse_double("stop_lat")} AS lat, {parse_double("stop_lon")} AS lon, parent_station,
           (lat BETWEEN 46.25 AND 48.6 AND lon BETWEEN -2.7 AND 0.95) IS TRUE AS regional
    FROM stops WHERE stop_id IS NOT NULL {qualify_first_line("stop_id")}),
study_days AS (
    SELECT service_date, (isodow(service_date) - 1)::INTEGER AS day_of_week,
           service_date IN ('2025-04-21', '2025-05-01', '2025-05-08', '2025-05-29', '2025-06-09') AS is_holiday,
           service_date IN ('2025-05-02', '2025-05-09', '2025-05-30') AS is_bridge,
           service_date BETWEEN '2025-04-05' AND '2025-04-21' AS is_vacation,
           CASE WHEN is_holiday OR day_of_week = 6 THEN 'dimanche_ferie' WHEN day_of_week = 5 THEN 'samedi'
                ELSE 'ouvre' END AS day_type,
           NOT (is_holiday OR is_bridge OR is_vacation) AS is_normal
    FROM (SELECT DATE '2025-04-07' + range::INTEGER AS service_date FROM range(84))),
offer AS (
    SELECT stop_id, service_date, time_period, sum(departures)::BIGINT AS departures
    FROM service_stop_departures JOIN active_days USING (service_id) JOIN study_days USING (service_date) GROUP BY ALL),
slots AS (
    SELECT stop_id, service_date, unnest((SELECT list(time_period) FROM periods)) AS time_period
    FROM (SELECT stop_id, unnest((SELECT list(service_date) FROM study_days)) AS service_date
          FROM first_stops WHERE regional AND stop_id IN (SELECT stop_id FROM offer))),
grid AS (
    SELECT slots.*, coalesce(departures, 0) AS departures, study_days.* EXCLUDE (service_date)
    FROM slots JOIN study_days USING (service_date) LEFT JOIN offer USING (stop_id, service_date, time_period))"""

_DESCRIPTIVE_CTES = """
feed_horizon AS (
    SELECT min(service_date) AS date_min, max(service_date) AS date_max,
           min(service_date) FILTER (is_full) AS first_full_date, max(service_date) FILTER (is_full) AS last_full_date,
           coalesce(floor(median(departures) FILTER (in_window AND isodow(service_date) <= 5)), 0)::BIGINT
               AS median_weekday,
           coalesce(floor(median(departures) FILTER (year(service_date) = 2026)), 0)::BIGINT AS median_2026
    FROM (SELECT *, 4 * departures > max(departures) OVER () AS is_full FROM daily_departures)),
period_means AS (
    SELECT day_type, time_period, period_order, count(DISTINCT service_date) AS normal_days,
           sum(departures) / normal_days AS departures_per_day, departures_per_day / hours AS departures_per_hour
    FROM grid JOIN periods USING (time_period) WHERE is_normal GROUP BY day_type, time_period, period_order, hours),
day_totals AS (SELECT day_type, sum(departures_per_day) AS day_total FROM period_means GROUP BY day_type),
supply_profile AS (
    SELECT *, departures_per_day / nullif(day_total, 0) AS share_of_day,
           1 - day_total / nullif((SELECT day_total FROM day_totals WHERE day_type = 'ouvre'), 0) AS drop_vs_working
    FROM period_means JOIN day_totals USING (day_type)),
levels AS (
    SELECT stop_id, stop_name, split_part(stop_id, ':', 1) AS network, lat AS stop_lat, lon AS stop_lon,
           total / 10 AS departures_per_day, peak / 10 AS morning_peak_per_day, peak = 0 AS no_morning_peak,
           CASE WHEN total < 50 THEN 1 WHEN total < 200 THEN 2 WHEN total < 500 THEN 3 ELSE 4 END AS service_class,
           total
    FROM (SELECT stop_id, sum(departures) AS total, sum(departures) FILTER (time_period = 'morning_peak') AS peak
          FROM grid WHERE day_type = 'ouvre' AND service_date BETWEEN '2025-05-12' AND '2025-05-25' GROUP BY stop_id)
    JOIN first_stops USING (stop_id))"""

_FORECAST_CTES = """
histories(history, first_date, last_date) AS (
    VALUES ('block 1', DATE '2025-04-07', DATE '2025-04-27'), ('block 2', DATE '2025-04-22', DATE '2025-05-11'),
           ('recent', DATE '2025-05-12', DATE '2025-05-25')),
history_rows AS (SELECT * FROM grid JOIN histories ON service_date BETWEEN first_date AND last_date),
type_profiles AS (
    SELECT history, stop_id, time_period, day_type, avg(departures) AS r_type
    FROM history_rows WHERE is_normal GROUP BY ALL),
weekday_profiles AS (
    SELECT history, stop_id, time_period, day_of_week, avg(departures) AS r_dow
    FROM history_rows WHERE is_normal GROUP BY ALL),
sunday_profiles AS (
    SELECT history, stop_id, time_period, avg(departures) AS r_dim
    FROM history_rows WHERE day_type = 'dimanche_ferie' GROUP BY ALL),
profiled AS (
    SELECT * REPLACE (coalesce(r_type, 0) AS r_type, coalesce(r_dow, 0) AS r_dow, coalesce(r_dim, 0) AS r_dim)
    FROM (SELECT *, CASE WHEN service_date >= '2025-05-26' THEN 'recent' WHEN service_date >= '2025-05-12'
                         THEN 'block 2' ELSE 'block 1' END AS history
          FROM grid WHERE service_date >= '2025-04-28')
    LEFT JOIN type_profiles USING (history, stop_id, time_period, day_type)
    LEFT JOIN weekday_profiles USING (history, stop_id, time_period, day_of_week)
    LEFT JOIN sunday_profiles USING (history, stop_id, time_period)),
training AS (SELECT * FROM grid WHERE service_date < '2025-05-26'),
bridge_day_ratios AS (
    SELECT time_period, avg(departures) FILTER (is_bridge) AS bridge_mean,
           avg(departures) FILTER (day_type = 'ouvre' AND is_normal) AS working_mean,
           bridge_mean / nullif(working_mean, 0) AS ratio
    FROM training GROUP BY time_period),
calendar_forecasts AS (
    SELECT stop_id, service_date, time_period, departures, is_holiday OR is_bridge AS is_special, b_v1, b_cal,
           if(day_type = 'dimanche_ferie', r_dim, r_type) AS b_cal_recent,
           b_cal_recent * if(is_bridge, coalesce(ratio, 1), 1) AS b_cal_recent_ponts
    FROM profiled JOIN bridge_day_ratios USING (time_period)
    JOIN (SELECT stop_id, time_period, avg(departures) AS b_v1 FROM training GROUP BY ALL) USING (stop_id, time_period)
    JOIN (SELECT stop_id, time_period, day_type, avg(departures) AS b_cal
          FROM training WHERE NOT is_vacation GROUP BY ALL) USING (stop_id, time_period, day_type)
    WHERE history = 'recent')"""

STUDY_CTES = ",".join([MODEL, _GRID_CTES, _DESCRIPTIVE_CTES, _FORECAST_CTES])

INDICATORS = """count(*) AS stop_count, median(departures_per_day) AS median_departures,
    avg((departures_per_day < 5)::INTEGER) AS share_under_5, avg(no_morning_peak::INTEGER) AS share_no_peak"""
