"""Forecasts and evaluation metrics for the study grid's test weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopgrid.forecasting import calendar_baselines, comparison, profiles
from stopgrid.settings import DEFAULT_STUDY, DateRange, Study
from stopgrid.study import StudyTables


def recent_profiles(
    spark: SparkSession,
    source: str,
    study: Study = DEFAULT_STUDY,
    history: DateRange | None = None,
) -> DataFrame:
    """Return each stop's typical departures by weekday and period over ``history`` (default: ``study.recent``)."""
    return profiles.weekly_profiles(
        StudyTables.open(spark, source, study).series, study, history or study.recent
    )


def bridge_day_ratios(
    spark: SparkSession, source: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the ratio of bridge-day supply to normal working-day supply for each period."""
    return calendar_baselines.bridge_day_ratios(
        StudyTables.open(spark, source, study).series, study
    )


def calendar_forecasts(
    spark: SparkSession, source: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return departures and the four calendar baseline forecasts per stop, test date and period."""
    return StudyTables.open(spark, source, study).baselines


def calendar_forecast_scores(
    spark: SparkSession, source: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return error metrics for the four calendar forecasts: overall, on holidays and bridge days, and on other days."""
    return comparison.score_methods(calendar_forecasts(spark, source, study))


def rolling_training_set(
    spark: SparkSession, source: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build a training set whose profile features come only from earlier weeks."""
    return profiles.build_rolling_training_set(
        StudyTables.open(spark, source, study).series, study
    )


def poisson_boosting_forecast(
    spark: SparkSession, source: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Predict departures per stop, test date and period using boosted trees with Poisson loss."""
    return StudyTables.open(spark, source, study, shared=True).boosted.drop(
        "is_special"
    )


def forecast_comparison(
    spark: SparkSession, source: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare all five methods on the same test weeks, reporting the selected method and each method's gain."""
    return StudyTables.open(spark, source, study, shared=True).comparison


def forecast_by_day(
    spark: SparkSession, source: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return forecast and planned regional totals for each test day."""
    return comparison.totals_by_day(calendar_forecasts(spark, source, study))


def forecast_error_by_segment(
    spark: SparkSession, source: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the best calendar forecast's error by network and service class."""
    tables = StudyTables.open(spark, source, study, shared=True)
    return comparison.error_by_segment(tables.baselines, tables.levels)
