"""DuckDB SQL queries for the modelling table, its splits and the historical baseline."""

from stopgrid.model_sql import MODEL
from stopgrid.sources.feed_sql import build_query

_SPLITS = """
window_dates AS (
    SELECT service_date, row_number() OVER (ORDER BY service_date) AS place,
           greatest(1, count(*) OVER () * 8 // 10) AS n
    FROM (SELECT DISTINCT service_date FROM stop_period_supply
          WHERE service_date BETWEEN '2025-04-07' AND '2025-06-29')),
features AS (
    SELECT service_date, stop_id, time_period, stop_lat, stop_lon, s.coordinate_status,
           (isodow(service_date) - 1)::INTEGER AS day_of_week, month(service_date)::INTEGER AS month,
           planned_departures, if(place <= n, 'train', 'test') AS side, place
    FROM stop_period_supply JOIN window_dates USING (service_date) JOIN model_stop s USING (stop_id)),
splits AS (
    SELECT fold, 'fold_' || fold AS evaluation, greatest(2, a * n // 100) AS learned,
           least(n, greatest(learned + 1, b * n // 100)) AS scored
    FROM (SELECT *, (SELECT max(n) FROM window_dates) AS n
          FROM (VALUES (1, 50, 67), (2, 67, 83), (3, 83, 100)) shares(fold, a, b))
    UNION ALL SELECT NULL, 'holdout', max(n), count(*) FROM window_dates),
split_rows AS (SELECT *, place <= learned AS learns FROM features JOIN splits ON place <= scored),
predictions AS (
    SELECT *, coalesce(own, by_period, overall) AS prediction,
           CASE WHEN own IS NOT NULL THEN 'stop_period' WHEN by_period IS NOT NULL THEN 'period' ELSE 'global' END
               AS basis
    FROM (SELECT *, avg(known) OVER (PARTITION BY evaluation, stop_id, time_period) AS own,
                 avg(known) OVER (PARTITION BY evaluation, time_period) AS by_period,
                 avg(known) OVER (PARTITION BY evaluation) AS overall
          FROM (SELECT *, if(learns, planned_departures, NULL) AS known FROM split_rows))
    WHERE NOT learns),
scores AS (
    SELECT evaluation, count(*) AS row_count, avg(abs(prediction - planned_departures)) AS mae,
           sqrt(avg(pow(prediction - planned_departures, 2))) AS rmse,
           if(count(DISTINCT planned_departures) > 1, 1 - rmse * rmse / var_pop(planned_departures), NULL) AS r2
    FROM predictions GROUP BY evaluation)"""

FORECAST_FEATURES = build_query(
    MODEL, _SPLITS, select="SELECT * EXCLUDE (place) FROM features"
)

EVENLY_SPACED_DATES = build_query(
    MODEL,
    select="""
    SELECT service_date, date_index, if(date_index < m, 'train', 'test') AS side, observation_count, planned_departures
    FROM (SELECT service_date, (row_number() OVER (ORDER BY service_date) - 1)::INTEGER AS date_index,
                 greatest(1, count(*) OVER () * 8 // 10) AS m, count(*) AS observation_count,
                 sum(planned_departures)::BIGINT AS planned_departures
          FROM stop_period_supply GROUP BY service_date)
    WHERE date_index >= m OR m <= 80 OR list_contains([i * (m - 1) // 79 FOR i IN range(80)], date_index)""",
)

EXPANDING_FOLDS = build_query(
    MODEL,
    _SPLITS,
    select="""
    SELECT fold, max(service_date) FILTER (learns) AS train_date_max,
           min(service_date) FILTER (NOT learns) AS validation_date_min, max(service_date) AS validation_date_max,
           count(*) FILTER (learns) AS train_rows, count(*) FILTER (NOT learns) AS validation_rows
    FROM split_rows WHERE fold IS NOT NULL GROUP BY fold""",
)

HISTORICAL_BASELINE = build_query(
    MODEL,
    _SPLITS,
    select="""
    SELECT service_date, stop_id, time_period, planned_departures, prediction, basis
    FROM predictions WHERE evaluation = 'holdout'""",
)

BASELINE_CROSS_VALIDATION = build_query(
    MODEL,
    _SPLITS,
    select="""
    SELECT * FROM scores
    UNION ALL SELECT 'cv_mean', NULL, avg(mae), NULL, NULL FROM scores WHERE evaluation != 'holdout'""",
)

HOLDOUT_TARGET_SUMMARY = build_query(
    MODEL,
    _SPLITS,
    select="""
    SELECT DISTINCT planned_departures, count(*) OVER (PARTITION BY planned_departures) AS row_count,
           min(planned_departures) OVER () AS target_min, max(planned_departures) OVER () AS target_max,
           avg(planned_departures) OVER () AS target_mean, count(DISTINCT planned_departures) OVER () AS distinct_values
    FROM features WHERE side = 'test'""",
)
