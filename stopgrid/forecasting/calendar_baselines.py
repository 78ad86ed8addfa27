"""Four baseline forecasts for the grid's test dates, based only on historical means and the calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopgrid.forecasting.profiles import select_profiles, add_candidate_profiles
from stopgrid.operators.grid import (
    GRID_KEY,
    explode_by_day,
    mean_departures,
    total_departures,
)
from stopgrid.settings import DAY_TYPES, SUNDAY_OR_HOLIDAY, Day, Study

OVERALL, BY_DAY_TYPE, RECENT, RECENT_WITH_BRIDGES = BASELINES = (
    "b_v1",
    "b_cal",
    "b_cal_recent",
    "b_cal_recent_ponts",
)


def bridge_day_ratios(series_df: DataFrame, study: Study) -> DataFrame:
    """Compute each period's ratio of mean departures on bridge days to normal working days, over the training dates."""

    def mean_across_stops(days: list[Day]) -> Column:
        return F.try_divide(F.sum(total_departures(days)), F.count("*") * len(days))

    training_days = study.days(study.training)
    means_df = series_df.groupBy("time_period").agg(
        mean_across_stops([day for day in training_days if day.is_bridge]).alias(
            "bridge_mean"
        ),
        mean_across_stops(
            [day for day in training_days if day.is_normal_working_day]
        ).alias("working_mean"),
    )
    return means_df.withColumn("ratio", F.try_divide("bridge_mean", "working_mean"))


def calendar_forecasts(series_df: DataFrame, study: Study) -> DataFrame:
    """Return the grid's test rows with actual ``departures`` and one forecast column per baseline.

    For each stop and period, ``b_v1`` is the mean over all training dates, ``b_cal`` is the mean for the same
    day type excluding vacations, and ``b_cal_recent`` is the recent profile for that day type.
    ``b_cal_recent_ponts`` scales ``b_cal_recent`` by ``bridge_day_ratios`` on bridge days.
    """
    training_days = study.days(study.training)
    term_days = [day for day in training_days if not day.is_vacation]
    day_type_means = [
        mean_departures(day for day in term_days if day.day_type == day_type)
        for day_type in DAY_TYPES
    ]
    profiles_df = add_candidate_profiles(series_df, study, study.recent).withColumns(
        {
            OVERALL: mean_departures(training_days),
            "by_type": F.map_from_arrays(
                F.lit(list(DAY_TYPES)), F.array(*day_type_means)
            ),
        }
    )
    # Small enough to broadcast: one row per period.
    ratios_df = F.broadcast(
        bridge_day_ratios(series_df, study).select("time_period", "ratio")
    )
    recent_profile = F.when(
        F.col("day_type") == SUNDAY_OR_HOLIDAY, F.col("r_dim")
    ).otherwise(F.col("r_type"))
    bridge_factor = F.coalesce(F.when(F.col("is_bridge"), F.col("ratio")), F.lit(1.0))
    return select_profiles(
        explode_by_day(
            profiles_df.join(ratios_df, "time_period"), study.days(study.test)
        )
    ).select(
        *GRID_KEY,
        "departures",
        F.expr("is_holiday OR is_bridge AS is_special"),
        OVERALL,
        F.expr("by_type[day_type]").alias(BY_DAY_TYPE),
        recent_profile.alias(RECENT),
        (recent_profile * bridge_factor).alias(RECENT_WITH_BRIDGES),
    )
