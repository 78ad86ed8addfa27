"""DuckDB SQL queries for the default study's profiles and calendar forecasts."""

from stopgrid.sources.feed_sql import build_query
from stopgrid.study_sql import STUDY_CTES

BRIDGE_DAY_RATIOS = build_query(STUDY_CTES, select="SELECT * FROM bridge_day_ratios")
CALENDAR_FORECASTS = build_query(STUDY_CTES, select="SELECT * FROM calendar_forecasts")

RECENT_PROFILES = build_query(
    STUDY_CTES,
    select="""
    SELECT DISTINCT stop_id, day_of_week, time_period, day_type, r_type, r_dow, r_dim
    FROM profiled WHERE history = 'recent' AND is_normal""",
)

CALENDAR_FORECAST_SCORES = build_query(
    STUDY_CTES,
    select=" UNION ALL ".join(
        f"""
        SELECT '{method}' AS method, count(*) AS row_count, avg(miss) AS mae, sqrt(avg(miss * miss)) AS rmse,
               avg(miss) FILTER (is_special) AS mae_special, avg(miss) FILTER (NOT is_special) AS mae_other
        FROM (SELECT is_special, abs({method} - departures) AS miss FROM calendar_forecasts)"""
        for method in ("b_v1", "b_cal", "b_cal_recent", "b_cal_recent_ponts")
    ),
)

ROLLING_TRAINING_SET = build_query(
    STUDY_CTES,
    select="""
    SELECT stop_id, service_date, time_period, if(history = 'block 1', 1, 2) AS block, departures, r_type, r_dow, r_dim,
           day_of_week, is_holiday, is_bridge, period_order - 1 AS period_code
    FROM profiled JOIN periods USING (time_period) WHERE history != 'recent'""",
)

FORECAST_BY_DAY = build_query(
    STUDY_CTES,
    select="""
    SELECT service_date, sum(departures)::BIGINT AS actual, sum(b_cal_recent_ponts) AS recent_bridge_forecast,
           sum(b_v1) AS first_version_forecast
    FROM calendar_forecasts GROUP BY service_date""",
)

FORECAST_ERROR_BY_SEGMENT = build_query(
    STUDY_CTES,
    select="""
    SELECT network, service_class, count(DISTINCT stop_id) AS stop_count, count(*) AS row_count,
           sum(departures)::BIGINT AS actual, sum(b_cal_recent_ponts) AS forecast,
           avg(abs(b_cal_recent_ponts - departures)) AS mae, mae * row_count / nullif(actual, 0) AS relative_error
    FROM calendar_forecasts JOIN levels USING (stop_id) GROUP BY network, service_class""",
)
