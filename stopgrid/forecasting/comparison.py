"""Evaluate forecasts on the grid's test dates, including slots with no departures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopgrid.forecasting import poisson
from stopgrid.forecasting.calendar_baselines import (
    BASELINES,
    OVERALL,
    RECENT_WITH_BRIDGES,
)
from stopgrid.functions.measures import mean_absolute_error, root_mean_squared_error
from stopgrid.functions.timetable import extract_network
from stopgrid.operators.grid import GRID_KEY

# Ordered by increasing complexity.
METHODS = (*BASELINES, poisson.METHOD)
SCORES = ("mae", "rmse", "mae_special", "mae_other")

# MAE is rounded to this many decimals for ranking. Ties go to the simpler method.
SCORE_DECIMALS = 3


def score_methods(
    forecasts_df: DataFrame, methods: Sequence[str] = BASELINES
) -> DataFrame:
    """Compute each method's error metrics in one pass: overall, on holidays and bridge days, and on other days."""
    is_special = F.col("is_special")
    scores = []
    for method in methods:
        error = F.col(method) - F.col("departures")
        scores.append(
            F.struct(
                F.lit(method).alias("method"),
                F.count("*").alias("row_count"),
                mean_absolute_error(error).alias("mae"),
                root_mean_squared_error(error).alias("rmse"),
                mean_absolute_error(F.when(is_special, error)).alias("mae_special"),
                mean_absolute_error(F.when(~is_special, error)).alias("mae_other"),
            )
        )
    return forecasts_df.agg(F.array(*scores).alias("scores")).select(F.inline("scores"))


def compare_methods(baselines_df: DataFrame, poisson_df: DataFrame) -> DataFrame:
    """Score all methods and flag the best as ``retained``.

    ``error_ratio`` is the MAE of the overall-mean baseline divided by the MAE of each method.
    """
    poisson_scores_df = score_methods(
        poisson_df.withColumnRenamed("prediction", poisson.METHOD), [poisson.METHOD]
    )
    scores_df = score_methods(baselines_df).unionByName(poisson_scores_df)
    method_order = F.array_position(F.lit(list(METHODS)), F.col("method")).cast("int")
    rank = F.row_number().over(
        Window.orderBy(F.round("mae", SCORE_DECIMALS).asc_nulls_last(), method_order)
    )
    baseline_mae = F.max(F.when(F.col("method") == OVERALL, F.col("mae"))).over(
        Window.partitionBy()
    )
    return scores_df.select(
        "method",
        method_order.alias("method_order"),
        *SCORES,
        (rank == 1).alias("retained"),
        F.try_divide(baseline_mae, F.col("mae")).alias("error_ratio"),
    )


def totals_by_day(baselines_df: DataFrame) -> DataFrame:
    """Return regional totals per test day for planned departures and the best and simplest baseline forecasts."""
    return baselines_df.groupBy("service_date").agg(
        F.sum("departures").alias("actual"),
        F.sum(RECENT_WITH_BRIDGES).alias("recent_bridge_forecast"),
        F.sum(OVERALL).alias("first_version_forecast"),
    )


def error_by_segment(
    baselines_df: DataFrame,
    service_levels_df: DataFrame,
    method: str = RECENT_WITH_BRIDGES,
) -> DataFrame:
    """Compute a method's error by network and service class to identify segments where it underperforms."""
    stop_errors_df = baselines_df.groupBy("stop_id").agg(
        F.count("*").alias("row_count"),
        F.sum("departures").alias("actual"),
        F.sum(method).alias("forecast"),
        F.sum(F.abs(F.col(method) - F.col("departures"))).alias("error"),
    )
    return (
        stop_errors_df.join(service_levels_df, "stop_id")
        .groupBy("network", "service_class")
        .agg(
            F.count("*").alias("stop_count"),
            *(F.sum(name).alias(name) for name in ("row_count", "actual", "forecast")),
            (F.sum("error") / F.sum("row_count")).alias("mae"),
            F.try_divide(F.sum("error"), F.sum("actual")).alias("relative_error"),
        )
    )


def compute_staleness(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Evaluate both feed editions' ``prediction`` against the new edition's ``departures``, by network.

    Slots from either edition are included, with missing values treated as 0.
    """
    old_df = old_df.selectExpr(*GRID_KEY, "prediction AS old")
    new_df = new_df.withColumnRenamed("prediction", "new")
    joined_df = old_df.join(new_df, list(GRID_KEY), "full")
    error_exprs = {
        edition: f"coalesce({edition}, 0) - coalesce(departures, 0)"
        for edition in ("old", "new")
    }
    stop_errors_df = joined_df.groupBy("stop_id").agg(
        F.count("*").alias("slots"),
        *(F.count(edition).alias(f"{edition}_slots") for edition in error_exprs),
        *(
            F.expr(f"sum(abs({error})) AS {edition}_absolute")
            for edition, error in error_exprs.items()
        ),
        *(
            F.expr(f"sum(pow({error}, 2)) AS {edition}_squared")
            for edition, error in error_exprs.items()
        ),
    )
    return stop_errors_df.groupBy(extract_network("stop_id").alias("network")).agg(
        F.expr("count(*) AS stop_count"),
        F.expr("count_if(old_slots = 0) AS new_stops"),
        F.expr("count_if(new_slots = 0) AS lost_stops"),
        *(
            F.expr(f"sum({edition}_absolute) / sum(slots) AS {edition}_mae")
            for edition in error_exprs
        ),
        *(
            F.expr(f"sqrt(sum({edition}_squared) / sum(slots)) AS {edition}_rmse")
            for edition in error_exprs
        ),
    )
