"""Build the dense grid of regional stops, dates and periods, zero-filled where there are no departures.

Averaging only over existing departures would hide the empty slots that indicate poor service. The grid is
stored as *series*: one row per stop and period, with a ``series`` array of daily departure counts over the
study window. A mean over any set of days is then a single-row expression, so profiles and forecasts need
no further join or shuffle, and series are exploded by date only when an output requires it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import astuple, fields
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopgrid.errors import InsufficientDataError
from stopgrid.functions.timetable import PERIOD_NAMES, extract_network
from stopgrid.operators.keyed import (
    repartition_if_needed,
    lookup_join,
    estimate_num_partitions,
)
from stopgrid.operators.published_supply import forbids_boarding
from stopgrid.operators.reshape import combine_summaries
from stopgrid.operators.service_days import with_day_patterns
from stopgrid.settings import Day, Study

GRID_KEY = ("stop_id", "service_date", "time_period")
CALENDAR_COLUMNS = ("day_of_week", "is_holiday", "is_bridge", "is_vacation", "day_type")

# Number of per-day sums in one aggregation. With many more, the generated code becomes several times slower.
_BLOCK_DAYS = 28


def supply_series(
    by_service: DataFrame,
    active_dates: DataFrame,
    stops: DataFrame,
    study: Study,
    hot_services: Sequence | None = None,
) -> DataFrame:
    """Build seven series, one per period, for each regional stop with a departure in the study window."""
    stop_blocks = _aggregate_day_blocks(
        by_service, active_dates, study, "stop_id", hot_services
    )
    regional_stops = filter_to_region(stops, study).select("stop_id")
    if num_partitions := estimate_num_partitions(by_service, growth=2):
        # Stop ids compress so well that Spark would otherwise broadcast them, making every task hold the full set.
        regional_stops = repartition_if_needed(
            regional_stops, num_partitions, "stop_id"
        ).hint("shuffle_hash")
    return _blocks_to_series(stop_blocks.join(regional_stops, "stop_id"), study)


def network_series(
    by_service: DataFrame, active_dates: DataFrame, stops: DataFrame, study: Study
) -> DataFrame:
    """Return ``supply_series`` summed by ``network``, without building the per-stop series."""
    by_network = (
        lookup_join(
            by_service,
            filter_to_region(stops, study).select("stop_id"),
            "stop_id",
            "left_semi",
        )
        .groupBy(
            "service_id", extract_network("stop_id").alias("network"), "time_period"
        )
        .agg(F.sum("departures").alias("departures"))
    )
    return _blocks_to_series(
        _aggregate_day_blocks(by_network, active_dates, study, "network"), study
    )


def filter_to_region(stops: DataFrame, study: Study) -> DataFrame:
    return stops.filter(study.region.holds(F.col("stop_lat"), F.col("stop_lon")))


def explode_by_day(series: DataFrame, days: Iterable[Day]) -> DataFrame:
    """Explode each series into one row per given day, with that day's ``departures`` and the fields of ``Day``."""
    calendar_sql = ", ".join(
        f"struct({', '.join(map(_sql_literal, astuple(day)))})" for day in days
    )
    if not calendar_sql:
        raise InsufficientDataError(
            "the study window holds none of the days that this table is measured on"
        )
    exploded = series.selectExpr(
        "*",
        f"inline(array({calendar_sql})) AS ({', '.join(field.name for field in fields(Day))})",
    )
    return exploded.selectExpr("* EXCEPT (series)", "series[day_index] AS departures")


def total_departures(days: Iterable[Day]) -> Column:
    """Sum a series' departures over the given days."""
    indexes = ", ".join(str(day.day_index) for day in days)
    return F.expr(
        f"aggregate(cast(array({indexes}) AS array<int>), 0L, (total, day) -> total + series[day])"
    )


def mean_departures(days: Iterable[Day]) -> Column:
    """Average a series' departures over the given days, including zeros. Return 0 if ``days`` is empty."""
    days = list(days)
    return total_departures(days) / len(days) if days else F.lit(0.0)


def supply_grid(series: DataFrame, study: Study) -> DataFrame:
    """Return one row per stop, period and date in the study window."""
    return explode_by_day(series, study.days()).select(
        *GRID_KEY, "departures", *CALENDAR_COLUMNS
    )


def grid_sparsity(series: DataFrame, days: Iterable[Day]) -> DataFrame:
    """Return one row with the number of ``grid_rows`` on the given days and the share with no departures, ``zero_share``."""
    return explode_by_day(series, days).agg(
        F.count("*").alias("grid_rows"),
        F.try_divide(F.count_if(F.col("departures") == 0), F.count("*")).alias(
            "zero_share"
        ),
    )


def perimeter(
    stop_times: DataFrame,
    by_service: DataFrame,
    stops: DataFrame,
    series: DataFrame,
    study: Study,
) -> DataFrame:
    """Return a one-row summary of the study's exclusions: no-pickup calls, out-of-region stops and empty slots."""
    call_stats = stop_times.agg(
        F.count("*").alias("total_calls"),
        F.count_if(forbids_boarding()).alias("no_pickup_calls"),
    )
    is_outside = ~study.region.holds(F.col("stop_lat"), F.col("stop_lon"))
    stop_stats = stops.join(by_service.select("stop_id").distinct(), "stop_id").agg(
        F.count("*").alias("active_stops"),
        F.count_if(is_outside).alias("outside_stops"),
        F.count_if(is_outside & F.col("stop_id").startswith(study.rail_prefix)).alias(
            "outside_rail_stops"
        ),
        F.count_if(F.col("stop_lat") == 0).alias("zero_latitude_stops"),
    )
    return combine_summaries(
        call_stats, stop_stats, grid_sparsity(series, study.days())
    )


def _aggregate_day_blocks(
    by_service: DataFrame,
    active_dates: DataFrame,
    study: Study,
    key: str,
    hot_services: Sequence | None = None,
) -> DataFrame:
    """Build ``blocks`` for each key: a map from period and day block to an array of daily departure counts.

    Departures are summed across services first, so each key collects only one entry per period and block.
    """
    study_dates = active_dates.filter(study.window.holds("service_date"))
    daily_sums_sql = ", ".join(
        f"sum(departures * getbit(pattern, {day}))" for day in range(_BLOCK_DAYS)
    )
    num_partitions = estimate_num_partitions(by_service, growth=2)
    group_keys = (key, "time_period", "block")
    with_patterns = with_day_patterns(
        by_service,
        study_dates,
        _BLOCK_DAYS,
        study.window.first,
        num_partitions,
        hot_services,
    )
    sums = (
        repartition_if_needed(with_patterns, num_partitions, *group_keys)
        .groupBy(*group_keys)
        .agg(F.expr(f"array({daily_sums_sql}) AS days"))
    )
    blocks = F.expr(
        "map_from_entries(collect_list(struct(time_period || block, days))) AS blocks"
    )
    return repartition_if_needed(sums, num_partitions, key).groupBy(key).agg(blocks)


def _blocks_to_series(blocks: DataFrame, study: Study) -> DataFrame:
    """Concatenate each period's blocks into one series, zero-filling missing blocks."""
    block_starts = [day.service_date for day in study.days()[::_BLOCK_DAYS]]
    block_exprs = (
        f"coalesce(blocks[time_period || '{start}'], array_repeat(0L, {_BLOCK_DAYS}))"
        for start in block_starts
    )
    periods = blocks.selectExpr(
        "*", f"explode(array{tuple(PERIOD_NAMES)}) AS time_period"
    )
    series_sql = f"slice(concat({', '.join(block_exprs)}), 1, {len(study.window)})"
    return periods.selectExpr("* EXCEPT (blocks)", f"{series_sql} AS series")


def _sql_literal(value: object) -> str:
    return f"DATE '{value}'" if isinstance(value, date) else repr(value)
