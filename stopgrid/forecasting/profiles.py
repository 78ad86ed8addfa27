"""Historical mean departures (profiles) per stop and period, used as features for the study's forecasts.

``r_type`` is the mean over normal days by day type, ``r_dow`` over normal days by day of week, and
``r_dim`` over all Sundays and holidays. A profile with no matching dates defaults to 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopgrid.functions.timetable import period_order
from stopgrid.operators.grid import GRID_KEY, explode_by_day, mean_departures
from stopgrid.operators.keyed import union_all
from stopgrid.settings import (
    DAY_TYPES,
    SUNDAY_OR_HOLIDAY,
    DateRange,
    Study,
    day_type_of,
)

PROFILES = ("r_type", "r_dow", "r_dim")
FEATURES = (*PROFILES, "day_of_week", "is_holiday", "is_bridge", "period_code")

_WEEK = range(7)


def add_candidate_profiles(
    series_df: DataFrame, study: Study, history: DateRange
) -> DataFrame:
    """Add each series' profiles for all day types and days of the week, as input to ``select_profiles``."""
    days = study.days(history)
    normal_days = [day for day in days if day.is_normal]
    day_type_means = [
        mean_departures(day for day in normal_days if day.day_type == day_type)
        for day_type in DAY_TYPES
    ]
    weekday_means = [
        mean_departures(day for day in normal_days if day.day_of_week == weekday)
        for weekday in _WEEK
    ]
    return series_df.withColumns(
        {
            "r_type": F.map_from_arrays(
                F.lit(list(DAY_TYPES)), F.array(*day_type_means)
            ),
            "r_dow": F.array(*weekday_means),
            "r_dim": mean_departures(
                day for day in days if day.day_type == SUNDAY_OR_HOLIDAY
            ),
        }
    )


def select_profiles(df: DataFrame) -> DataFrame:
    """Select the profiles matching each row's ``day_type`` and ``day_of_week``."""
    return df.withColumns(
        {"r_type": F.expr("r_type[day_type]"), "r_dow": F.expr("r_dow[day_of_week]")}
    )


def weekly_profiles(
    series_df: DataFrame, study: Study, history: DateRange
) -> DataFrame:
    """Return the profiles per stop and period for each day of a normal week."""
    exploded_days = F.posexplode(
        F.lit([day_type_of(weekday) for weekday in _WEEK])
    ).alias("day_of_week", "day_type")
    profiles_df = select_profiles(
        add_candidate_profiles(series_df, study, history).select("*", exploded_days)
    )
    return profiles_df.select(
        "stop_id", "day_of_week", "time_period", "day_type", *PROFILES
    )


def build_features(
    series_df: DataFrame, study: Study, target: DateRange, history: DateRange
) -> DataFrame:
    """Build grid rows with ``FEATURES`` for the ``target`` dates, using profiles from the ``history`` dates."""
    encoded_df = series_df.withColumn(
        "period_code", period_order(F.col("time_period")) - 1
    )
    features_df = select_profiles(
        explode_by_day(
            add_candidate_profiles(encoded_df, study, history), study.days(target)
        )
    )
    return features_df.select(*GRID_KEY, "departures", *FEATURES)


def build_rolling_training_set(series_df: DataFrame, study: Study) -> DataFrame:
    """The ``feature_rows`` of the study's training blocks, numbered from 1 in ``block``."""
    block_dfs = [
        build_features(series_df, study, block.target, block.history).withColumn(
            "block", F.lit(block_number)
        )
        for block_number, block in enumerate(study.blocks, start=1)
    ]
    return union_all(block_dfs).select(*GRID_KEY, "block", "departures", *FEATURES)
