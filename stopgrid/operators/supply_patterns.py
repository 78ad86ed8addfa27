"""Distribution of regional supply over the day, week and season, computed from the grid's time series."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopgrid.functions.measures import map_lookup
from stopgrid.functions.timetable import extract_network, period_hours, period_order
from stopgrid.operators.grid import explode_by_day
from stopgrid.settings import WORKING_DAY, Study

# A week is flagged as a break if supply changes by more than 1/N of the previous week's value.
BREAK_THRESHOLD_DIVISOR = 10

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def supply_profile(series: DataFrame, study: Study) -> DataFrame:
    """Compute departures per normal day and per hour by day type and period, and the drop versus a working day."""
    normal_days = [day for day in study.days() if day.is_normal]
    normal_day_count = map_lookup(
        F.col("day_type"), Counter(day.day_type for day in normal_days)
    ).cast("bigint")
    period = F.col("time_period")
    per_day = F.col("departures_per_day")
    day_total = F.col("day_total")
    working_total = F.max(F.when(F.col("day_type") == WORKING_DAY, day_total)).over(
        Window.partitionBy()
    )
    return (
        explode_by_day(series, normal_days)
        .groupBy("day_type", "time_period")
        .agg(F.sum("departures").alias("departures"))
        .withColumn("departures_per_day", F.col("departures") / normal_day_count)
        .withColumn(
            "day_total",
            F.sum("departures").over(Window.partitionBy("day_type")) / normal_day_count,
        )
        .select(
            "day_type",
            "time_period",
            period_order(period).alias("period_order"),
            normal_day_count.alias("normal_days"),
            "departures_per_day",
            (per_day / period_hours(period)).alias("departures_per_hour"),
            "day_total",
            F.try_divide(per_day, day_total).alias("share_of_day"),
            (1 - F.try_divide(day_total, working_total)).alias("drop_vs_working"),
        )
    )


def network_supply_breaks(network_series: DataFrame, study: Study) -> DataFrame:
    """Compare each network's departures per normal working day week over week. A break indicates a new timetable."""
    working_days = [day for day in study.days() if day.is_normal_working_day]
    weeks = (
        explode_by_day(network_series, working_days)
        .groupBy(
            "network", F.date_sub("service_date", "day_of_week").alias("week_start")
        )
        .agg(
            F.sum("departures").alias("departures"),
            F.expr(
                "bigint(bit_count(bit_or(shiftleft(1, day_of_week)))) AS working_days"
            ),
        )
    )
    total = F.col("departures")
    days = F.col("working_days")
    window = Window.partitionBy("network").orderBy("week_start")
    prev_total = F.lag(total).over(window)
    prev_days = F.lag(days).over(window)
    # Cross-multiply instead of dividing, so the two means are compared exactly.
    is_break = (
        F.abs(total * prev_days - prev_total * days) * BREAK_THRESHOLD_DIVISOR
        > prev_total * days
    )
    return weeks.select(
        "network",
        "week_start",
        "working_days",
        (total / days).alias("departures_per_day"),
        (prev_total / prev_days).alias("previous_per_day"),
        F.try_divide(total / days, prev_total / prev_days).alias("ratio"),
        F.coalesce(is_break, F.lit(False)).alias("is_break"),
    )


def approx_supply_quantiles(series: DataFrame, study: Study) -> DataFrame:
    """Estimate quantiles of daily departures per stop, including zeros, by network and day type."""
    stop_days = (
        explode_by_day(series, study.days())
        .groupBy("stop_id", "day_index", "day_type")
        .agg(F.sum("departures").alias("departures"))
    )
    groups = stop_days.groupBy(
        extract_network("stop_id").alias("network"), "day_type"
    ).agg(
        F.count("*").alias("stop_days"),
        F.percentile_approx(
            "departures", list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_columns = (
        F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return groups.select("network", "day_type", "stop_days", *quantile_columns)
