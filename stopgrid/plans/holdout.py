"""Plans for the modelling table, its chronological splits and the historical baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopgrid.forecasting import historical, timeline
from stopgrid.forecasting import modelling_table as modelling
from stopgrid.model import FeedModel
from stopgrid.settings import DEFAULT_STUDY, DateRange

COMPLETE_WEEKS = DEFAULT_STUDY.window


def forecast_features(
    spark: SparkSession,
    source: str,
    dates: DateRange = COMPLETE_WEEKS,
    train_share: float = timeline.TRAIN_SHARE,
) -> DataFrame:
    """Return departures per stop, date and period with six features known at prediction time, split by date."""
    return _build_modelling_table(spark, source, dates, train_share).rows


def evenly_spaced_dates(
    spark: SparkSession, source: str, keep: int = timeline.THINNED_TRAIN_DATES
) -> DataFrame:
    """Downsample the full calendar to evenly spaced training dates plus all test dates, with daily supply totals."""
    daily_totals = (
        FeedModel.open(spark, source)
        .stop_period_departures()
        .groupBy("service_date")
        .agg(
            F.count("*").alias("observation_count"),
            F.sum("planned_departures").alias("planned_departures"),
        )
    )
    return timeline.evenly_spaced_dates(daily_totals, keep)


def sample_by_date(
    spark: SparkSession, source: str, dates: DateRange = COMPLETE_WEEKS
) -> DataFrame:
    """Return a deterministic stratified sample of the modelling table, with equal date quotas within each split."""
    sample = modelling.sample_by_date(_build_modelling_table(spark, source, dates))
    return sample.select(*modelling.KEY, "side", modelling.TARGET)


def expanding_folds(
    spark: SparkSession, source: str, dates: DateRange = COMPLETE_WEEKS
) -> DataFrame:
    """Return the date boundaries and row counts of the three expanding-window validation folds."""
    counts = modelling.target_counts(
        FeedModel.open(spark, source).stop_period_departures(dates)
    )
    return modelling.fold_layout(counts, timeline.Timeline.of(counts))


def historical_baseline(
    spark: SparkSession, source: str, dates: DateRange = COMPLETE_WEEKS
) -> DataFrame:
    """Predict departures for each test row from historical means."""
    table = _build_modelling_table(spark, source, dates)
    return historical.predict(table.rows, [table.timeline.holdout]).drop("evaluation")


def baseline_cross_validation(
    spark: SparkSession, source: str, dates: DateRange = COMPLETE_WEEKS
) -> DataFrame:
    """Return the historical baseline's error metrics per fold, averaged across folds, and on the holdout set."""
    return historical.cross_validation(_build_modelling_table(spark, source, dates))


def holdout_target_summary(
    spark: SparkSession, source: str, dates: DateRange = COMPLETE_WEEKS
) -> DataFrame:
    """Summarise the distribution of departures in the test set."""
    counts = modelling.target_counts(
        FeedModel.open(spark, source).stop_period_departures(dates)
    )
    return modelling.holdout_target_summary(counts, timeline.Timeline.of(counts))


def _build_modelling_table(
    spark: SparkSession,
    source: str,
    dates: DateRange,
    train_share: float = timeline.TRAIN_SHARE,
) -> modelling.ModellingTable:
    return modelling.ModellingTable.build(
        FeedModel.open(spark, source).stop_period_departures(dates), train_share
    )
