"""DuckDB SQL equivalents of the batch job results."""

from stopgrid.model_sql import MODEL
from stopgrid.plans.catalogue_sql import STOP_EDITS
from stopgrid.plans.supply_sql import CORRELATION
from stopgrid.sources.feed_sql import (
    DELIVERIES,
    WEATHER,
    cell_by_name,
    day,
    parse_integer,
    parse_double,
    on_next_edition,
    period_of_hour,
    parse_seconds,
    build_query,
    strip,
)
from stopgrid.sources.schemas import FEED_FILES, FeedFile
from stopgrid.study_sql import INDICATORS, STUDY_CTES


def _count_sql(from_clause: str | None) -> str:
    return f"(SELECT count(*) FROM {from_clause})" if from_clause else "NULL"


def _section_counts_sql(metrics_by_section: dict[str, dict[str, str]]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{section}' AS section, '{metric}' AS metric, {_count_sql(from_clause)} AS value"
        for section, metrics in metrics_by_section.items()
        for metric, from_clause in metrics.items()
    )


def _file_profile_sql(file: FeedFile) -> str:
    metrics = {"rows": "count(*)", "columns": f"'{','.join(file.columns)}'"}
    metrics |= {
        f"blank:{name}": f"nullif(count(*) - count({name}), 0)" for name in file.columns
    }
    if "service_id" in file.columns:
        metrics["unique_service_id"] = "nullif(count(DISTINCT service_id), 0)"
    if file.name == "routes":
        metrics["unique_route_type"] = (
            "string_agg(DISTINCT route_type, ',' ORDER BY route_type)"
        )
    if file.name == "calendar_dates":
        metrics |= {"min_date": "min(date)", "max_date": "max(date)"}
    if file.name == "stops":
        lat = parse_double("stop_lat")
        lon = parse_double("stop_lon")
        conditions = {
            "invalid_coordinate": f"{lat} IS NULL OR {lon} IS NULL",
            "latitude_outside_pdl_bbox": f"{lon} IS NOT NULL AND {lat} NOT BETWEEN 46.0 AND 48.6",
            "longitude_outside_pdl_bbox": f"{lat} IS NOT NULL AND {lon} NOT BETWEEN -2.4 AND 0.5",
        }
        metrics |= {
            name: f"nullif(count(*) FILTER ({condition}), 0)"
            for name, condition in conditions.items()
        }
    values = ", ".join(f"({value})::VARCHAR" for value in metrics.values())
    return f"SELECT '{file.table_name}', unnest({list(metrics)}), unnest([{values}]) FROM {file.name}"


FEED_DIAGNOSTIC = build_query(
    MODEL,
    WEATHER,
    select=f"""
    SELECT * FROM ({" UNION ALL ".join(map(_file_profile_sql, FEED_FILES))}
                   UNION ALL SELECT 'weather_files', 'rows', count(*)::VARCHAR FROM weather_files
                   UNION ALL SELECT 'weather_files', 'observation_count', count(*)::VARCHAR FROM weather_lines
                  ) findings(table_name, metric, value)
    WHERE value IS NOT NULL""",
)

_IDS = {
    "routes": "route_id FROM routes",
    "stops": "stop_id FROM stops",
    "trips": "trip_id FROM trips",
}
_NON_UNIQUE_IDS = {
    "services": "service_id FROM calendar_dates",
    "shapes": "shape_id FROM shapes",
}
_REJECTION_REASONS = (
    "missing_reference",
    "invalid_time_or_sequence",
    "arrival_after_departure",
    "non_increasing_sequence",
)
_QUALITY_COUNTS = {
    "reference_counts": {
        name: f"(SELECT DISTINCT {ids}) ids(id) WHERE id IS NOT NULL"
        for name, ids in (_IDS | _NON_UNIQUE_IDS).items()
    },
    "duplicate_primary_keys": {
        name: f"(SELECT {ids} EXCEPT ALL SELECT DISTINCT {ids}) ids(id) WHERE id IS NOT NULL"
        for name, ids in _IDS.items()
    },
    "stops": {
        status: f"clean_stops WHERE coordinate_status = '{status}'"
        for status in ("within_pdl_bbox", "outside_pdl_bbox", "invalid_coordinate")
    },
    "stop_times": {
        "rows_read": "stop_times",
        "rows_written": "clean_stop_times",
        **{
            f"rows_with_{reason}": f"screened_stop_times WHERE reject_reason = '{reason}'"
            for reason in _REJECTION_REASONS
        },
        "trips_with_stop_times": "first_trips SEMI JOIN clean_stop_times USING (trip_id)",
        "trips_without_stop_times": "first_trips ANTI JOIN clean_stop_times USING (trip_id)",
        "trips_with_fewer_than_two_stops": """first_trips
            ANTI JOIN (SELECT trip_id FROM clean_stop_times GROUP BY trip_id HAVING count(*) > 1) USING (trip_id)""",
    },
}
FEED_QUALITY_COUNTS = build_query(MODEL, select=_section_counts_sql(_QUALITY_COUNTS))

STOP_TIME_QUARANTINE = build_query(
    MODEL,
    select="""
    SELECT line_no, raw.trip_id, raw.stop_id, raw.stop_sequence, arrival_time, departure_time, reject_reason
    FROM gtfs_stop_times raw JOIN screened_stop_times USING (line_no) WHERE reject_reason IS NOT NULL""",
)

# Maps each model table name to its (staging table, loaded table) pair.
_STAGING_AND_MODEL_TABLES = {
    "agency": ("agency", "model_agency"),
    "route": ("routes", "model_route"),
    "stop": ("stops", "model_stop"),
    "service": (None, "model_service"),
    "service_date": ("calendar_dates", "model_service_date"),
    "shape": (None, "model_shape"),
    "trip": ("trips", "model_trip"),
    "stop_time": ("clean_stop_times", "model_stop_time"),
    "transfer": ("transfers", "model_transfer"),
    "weather_observation": ("weather_lines", "weather_observation"),
}
LOADED_ROW_COUNTS = build_query(
    MODEL,
    WEATHER,
    select="SELECT *, staging_rows - final_rows AS dropped_rows FROM ({})".format(
        "\nUNION ALL ".join(
            f"SELECT '{name}' AS table_name, {_count_sql(staging_table)} AS staging_rows, {_count_sql(model_table)} AS final_rows"
            for name, (staging_table, model_table) in _STAGING_AND_MODEL_TABLES.items()
        )
    ),
)

_ORPHANS = {
    "orphan_route_agency": "model_route ANTI JOIN model_agency USING (agency_id)",
    "orphan_service_date_service": "model_service_date ANTI JOIN model_service USING (service_id)",
    "orphan_trip_route": "model_trip ANTI JOIN model_route USING (route_id)",
    "orphan_trip_service": "model_trip ANTI JOIN model_service USING (service_id)",
    "orphan_trip_shape": "model_trip ANTI JOIN model_shape USING (shape_id) WHERE shape_id IS NOT NULL",
    "orphan_stop_time_trip": "model_stop_time ANTI JOIN model_trip USING (trip_id)",
    "orphan_stop_time_stop": "model_stop_time ANTI JOIN model_stop USING (stop_id)",
    "orphan_transfer_from_stop": "model_transfer ANTI JOIN model_stop ON from_stop_id = stop_id",
    "orphan_transfer_to_stop": "model_transfer ANTI JOIN model_stop ON to_stop_id = stop_id",
}
_ALL_ORPHANS = " UNION ALL ".join(
    f"SELECT 1 FROM {from_clause}" for from_clause in _ORPHANS.values()
)
_VALIDATION_COUNTS = {
    "volumes": {
        name: model_table
        for name, (_, model_table) in _STAGING_AND_MODEL_TABLES.items()
    },
    "orphans": {**_ORPHANS, "foreign_key_anomaly_count": f"({_ALL_ORPHANS})"},
    "exception_types": {
        code: f"model_service_date WHERE exception_type = {code}" for code in "12"
    },
    "weather": {
        "active_service_dates": """(SELECT observed_at[1:10]::DATE FROM weather_observation
            INTERSECT SELECT service_date FROM model_service_date WHERE exception_type = 1)"""
    },
    "views": {
        view: view
        for view in ("stop_day_supply", "route_day_supply", "stop_period_supply")
    },
}
VALIDATION_COUNTS = build_query(
    MODEL, WEATHER, select=_section_counts_sql(_VALIDATION_COUNTS)
)

SUPPLY_ANALYSIS = build_query(
    MODEL,
    """
    dates AS (
        SELECT service_date, row_number() OVER (ORDER BY service_date) > greatest(1, count(*) OVER () * 8 // 10) AS test
        FROM stop_period_supply GROUP BY service_date),
    judged AS (
        SELECT *, avg(planned_departures) FILTER (NOT test) OVER (PARTITION BY stop_id, time_period) AS own,
               coalesce(own, avg(planned_departures) FILTER (NOT test) OVER (PARTITION BY time_period))
                   - planned_departures AS miss
        FROM stop_period_supply JOIN dates USING (service_date))""",
    select="""
    SELECT count(*) AS observation_count, count(DISTINCT service_date) AS date_count, min(service_date) AS date_min,
           max(service_date) AS date_max, count(DISTINCT service_date) FILTER (NOT test) AS train_date_count,
           count(DISTINCT service_date) FILTER (test) AS test_date_count,
           count(*) FILTER (test) AS test_observation_count,
           count(*) FILTER (test AND own IS NULL) AS fallback_observation_count,
           avg(abs(miss)) FILTER (test) AS mae, sqrt(avg(miss * miss) FILTER (test)) AS rmse
    FROM judged""",
)

SUPPLY_HYPOTHESES = build_query(
    MODEL,
    CORRELATION,
    select="""
    SELECT 'h1' AS hypothesis, time_period AS bucket, period_order AS sort_order, avg(planned_departures) AS value,
           count(*) AS observation_count
    FROM stop_period_supply JOIN periods USING (time_period) GROUP BY 2, 3
    UNION ALL
    SELECT 'h2', if(isodow(service_date) > 5, 'Week-end', 'Jour ouvré'), if(isodow(service_date) > 5, 2, 1),
           avg(planned_departures), count(*)
    FROM stop_period_supply GROUP BY 2, 3
    UNION ALL SELECT 'h3', 'pearson', 1, pearson, observation_count FROM correlation
    UNION ALL SELECT 'h3', 'spearman_grouped', 2, spearman_grouped, observation_count FROM correlation""",
)

# Headline metrics that do not depend on a trained model.
DESCRIPTIVE_HEADLINES = build_query(
    STUDY_CTES,
    select=f"""
    SELECT (SELECT count(*) FROM grid) AS grid_rows, (SELECT avg((departures = 0)::INTEGER) FROM grid) AS zero_share,
           (SELECT first_full_date FROM feed_horizon) AS first_full_date,
           (SELECT last_full_date FROM feed_horizon) AS last_full_date,
           (SELECT max(day_total) FROM supply_profile WHERE day_type = 'ouvre') AS working_day_departures,
           (SELECT max(drop_vs_working) FROM supply_profile WHERE day_type = 'samedi') AS saturday_drop,
           (SELECT max(drop_vs_working) FROM supply_profile WHERE day_type = 'dimanche_ferie') AS sunday_drop,
           {INDICATORS}, (SELECT count(*) FROM calendar_forecasts) AS test_rows,
           (SELECT avg((departures = 0)::INTEGER) FROM calendar_forecasts) AS test_zero_share
    FROM levels""",
)

STOP_EXPORT = build_query(
    STUDY_CTES,
    select="""
    SELECT stop_id, stop_name AS nom_arret, network AS reseau,
           replace(regexp_replace(stop_lat::DECIMAL(15, 12)::VARCHAR, '\\B0+$', ''), '.', ',') AS latitude,
           replace(regexp_replace(stop_lon::DECIMAL(15, 12)::VARCHAR, '\\B0+$', ''), '.', ',') AS longitude,
           replace(printf('%.1f', departures_per_day), '.', ',') AS departs_jour,
           replace(printf('%.1f', morning_peak_per_day), '.', ',') AS departs_pointe_matin,
           ['1 · Très faible (< 5)', '2 · Faible (5-19)', '3 · Moyenne (20-49)', '4 · Forte (50 et +)'][service_class]
               AS classe_desserte,
           if(no_morning_peak, 'Oui', 'Non') AS sans_depart_pointe_matin
    FROM levels""",
)

DELIVERED_ROW_COUNTS = build_query(
    STUDY_CTES,
    WEATHER,
    select="""
    SELECT 'clean_stops' AS output_name, count(*) AS row_count FROM clean_stops
    UNION ALL SELECT 'clean_stop_times', count(*) FROM clean_stop_times
    UNION ALL SELECT 'stop_time_quarantine', count(reject_reason) FROM screened_stop_times
    UNION ALL SELECT 'model_stop_time', count(*) FROM model_stop_time
    UNION ALL SELECT 'weather_observations', count(*) FROM weather_observation
    UNION ALL SELECT 'stop_day_supply', count(*) FROM stop_day_supply
    UNION ALL SELECT 'stop_period_supply', count(*) FROM stop_period_supply
    UNION ALL SELECT 'daily_departures', count(*) FROM daily_departures
    UNION ALL SELECT 'stop_service_levels', count(*) FROM levels""",
)

MAINTAINED_STOPS = build_query(
    MODEL, STOP_EDITS, select="SELECT * EXCLUDE (last_request_id) FROM maintained_stops"
)
WEATHER_OBSERVATIONS = build_query(WEATHER, select="SELECT * FROM weather_observation")
SERVICE_STOP_DEPARTURES = build_query(
    STUDY_CTES, select="SELECT * FROM service_stop_departures"
)

DELIVERED_STOP_TIMES = build_query(
    DELIVERIES,
    select=f"""
    SELECT file_id, record_no, {cell_by_name("trip_id")} AS trip_id, {cell_by_name("stop_id")} AS stop_id,
           {parse_integer(cell_by_name("stop_sequence"))} AS stop_sequence, {parse_seconds(cell_by_name("arrival_time"))} AS arrival_seconds,
           {parse_seconds(cell_by_name("departure_time"))} AS departure_seconds, {parse_integer(cell_by_name("pickup_type"))} AS pickup_type,
           {parse_integer(cell_by_name("drop_off_type"))} AS drop_off_type, {cell_by_name("stop_headsign")} AS stop_headsign
    FROM delivered_records WHERE base_name = 'stop_times.txt' AND NOT ragged""",
)

_MERGED_CALENDAR = f"""
changes AS (
    SELECT {cell_by_name("service_id")} AS service_id, {day(cell_by_name("date"))} AS service_date,
           {parse_integer(cell_by_name("exception_type"))} AS new_type, file_id
    FROM delivered_records
    WHERE base_name = 'calendar_dates.txt' AND NOT ragged AND service_date IS NOT NULL AND new_type IN (1, 2)
      AND service_id IN (SELECT service_id FROM model_service)
    QUALIFY row_number() OVER (PARTITION BY service_id, service_date
                               ORDER BY received_at DESC, file_id DESC, record_no DESC) = 1),
merged_calendar AS (
    SELECT service_id, service_date, coalesce(new_type, stored.exception_type) AS exception_type, file_id,
           CASE WHEN stored.exception_type IS NULL THEN 'inserted' WHEN stored.exception_type != new_type THEN 'updated'
                ELSE 'unchanged' END AS change_kind
    FROM model_service_date stored FULL JOIN changes USING (service_id, service_date))"""

MERGED_CALENDAR = build_query(
    MODEL, DELIVERIES, _MERGED_CALENDAR, select="SELECT * FROM merged_calendar"
)

DEPARTURE_CHANGES = build_query(
    MODEL,
    DELIVERIES,
    _MERGED_CALENDAR,
    select="""
    SELECT service_date, stop_id, coalesce(planned_departures, 0) AS departures_before,
           coalesce(rebuilt, 0) AS departures_after, departures_after - departures_before AS delta
    FROM stop_day_supply
    FULL JOIN (SELECT service_date, stop_id, count(*) AS rebuilt FROM boardings JOIN merged_calendar USING (service_id)
               WHERE exception_type = 1 GROUP BY ALL) USING (service_date, stop_id)
    WHERE delta != 0""",
)

UPDATED_VIEW_CONTENTS = build_query(
    MODEL,
    DELIVERIES,
    _MERGED_CALENDAR,
    STOP_EDITS,
    f"""
    updated AS (
        SELECT *, {period_of_hour("departure_seconds / 3600")} AS time_period
        FROM boardings JOIN merged_calendar USING (service_id) JOIN maintained_stops USING (stop_id)
        JOIN model_route USING (route_id) WHERE exception_type = 1),
    viewed(view_name, entity_id, entity_name, coordinate_status, service_date, part) AS (
        SELECT 'stop_day_supply', stop_id, stop_name, NULL, service_date, '' FROM updated
        UNION ALL
        SELECT 'stop_period_supply', stop_id, stop_name, coordinate_status, service_date, time_period FROM updated
        UNION ALL
        SELECT 'route_day_supply', route_id, coalesce(route_short_name, route_long_name), NULL, service_date, ''
        FROM updated)""",
    select="""
    SELECT view_name, entity_id, entity_name, coordinate_status, count(DISTINCT (service_date, part)) AS row_count,
           count(*) AS planned_departures, min(service_date) AS first_date, max(service_date) AS last_date
    FROM viewed GROUP BY ALL""",
)

_LEVEL_COUNTS = {
    f"class_{class_id}": f"levels WHERE service_class = {class_id}"
    for class_id in (1, 2, 3, 4)
}
_LEVEL_COUNTS["no_morning_peak"] = "levels WHERE no_morning_peak"
_SERVICE_CLASS_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT 'service_levels', '{name}', {_count_sql(from_clause)}"
    for name, from_clause in _LEVEL_COUNTS.items()
)
_QUALITY_AND_CLASS_COUNTS_SQL = f"FROM ({FEED_QUALITY_COUNTS}) UNION ALL FROM ({build_query(STUDY_CTES, select=_SERVICE_CLASS_COUNTS_SQL)})"


def _file_counts_sql(prefix: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT 'rows', '{name}', count(*) FROM {prefix}_{name}
        UNION ALL SELECT 'blanks', '{name}.' || name, count(*) - count({strip("value")})
        FROM {prefix}_{name} UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (line_no)))) GROUP BY name"""
        for name in ("stops", "calendar_dates", "trips", "stop_times")
    )


EDITION_COUNTS = f"""
SELECT section, metric, a.value AS first_value, b.value AS next_value
FROM ({_QUALITY_AND_CLASS_COUNTS_SQL} UNION ALL {_file_counts_sql("gtfs")}) a
FULL JOIN ({on_next_edition(_QUALITY_AND_CLASS_COUNTS_SQL)} UNION ALL {_file_counts_sql("next")}) b USING (section, metric)"""

_FORECASTS = build_query(STUDY_CTES, select="SELECT * FROM calendar_forecasts")
FORECAST_STALENESS = f"""
SELECT split_part(stop_id, ':', 1) AS network, count(DISTINCT stop_id) AS stop_count,
       count(DISTINCT stop_id) FILTER (is_new) AS new_stops, count(DISTINCT stop_id) FILTER (is_lost) AS lost_stops,
       avg(abs(stale - actual)) AS old_mae, avg(abs(fresh - actual)) AS new_mae,
       sqrt(avg((stale - actual) ^ 2)) AS old_rmse, sqrt(avg((fresh - actual) ^ 2)) AS new_rmse
FROM (SELECT stop_id, a.departures IS NULL AS is_new, b.departures IS NULL AS is_lost,
             coalesce(b.departures, 0) AS actual, coalesce(a.b_cal_recent_ponts, 0) AS stale,
             coalesce(b.b_cal_recent_ponts, 0) AS fresh
      FROM ({_FORECASTS}) a FULL JOIN ({on_next_edition(_FORECASTS)}) b USING (stop_id, service_date, time_period))
GROUP BY network"""
