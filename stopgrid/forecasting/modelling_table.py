"""Feature table of departures per stop, date and period, used by the tree models and the historical baseline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopgrid.forecasting.timeline import TEST, TRAIN, TRAIN_SHARE, Timeline
from stopgrid.functions.measures import map_lookup
from stopgrid.functions.timetable import COORDINATE_STATUSES, PERIOD_NAMES
from stopgrid.sources.scratch import materialize

KEY = ("service_date", "stop_id", "time_period")
TARGET = "planned_departures"

# All features are known at prediction time. Route counts and departure times would leak the target.
FEATURES = (
    "stop_lat",
    "stop_lon",
    "coordinate_status",
    "time_period",
    "day_of_week",
    "month",
)
COORDINATES = ("stop_lat", "stop_lon")
CATEGORIES = {
    "time_period": PERIOD_NAMES,
    "coordinate_status": list(COORDINATE_STATUSES),
}

SEED = 42
TRAIN_SAMPLE_ROWS = 10_000
TEST_SAMPLE_ROWS = 30_000


@dataclass(frozen=True)
class ModellingTable:
    """A feature table and its ``timeline``. ``rows`` has ``KEY``, ``FEATURES``, ``TARGET`` and a train/test ``side``."""

    rows: DataFrame
    timeline: Timeline

    @classmethod
    def build(
        cls, departures_df: DataFrame, train_share: float = TRAIN_SHARE
    ) -> ModellingTable:
        """Build the table from departures per stop, date and period.

        The input must include stop locations and cover only dates for which the feed is complete.
        """
        features_df = departures_df.withColumns(
            {"day_of_week": F.weekday("service_date"), "month": F.month("service_date")}
        )
        df = materialize(
            features_df.select(
                *KEY, *(name for name in FEATURES if name not in KEY), TARGET
            )
        )
        timeline = Timeline.of(df, train_share)
        return cls(
            df.withColumn(
                "side", F.when(timeline.holdout.learns, TRAIN).otherwise(TEST)
            ),
            timeline,
        )

    @property
    def test_rows(self) -> DataFrame:
        return self.rows.filter(self.timeline.holdout.scores)


def target_counts(departures_df: DataFrame) -> DataFrame:
    """Materialize ``row_count`` per date and target value for ``fold_layout`` and ``holdout_target_summary``."""
    return materialize(
        departures_df.groupBy("service_date", TARGET).agg(
            F.count("*").alias("row_count")
        )
    )


def fold_layout(counts_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Return the date bounds and row counts of each validation fold."""
    fold_structs = [
        F.struct(
            F.lit(fold_number).alias("fold"),
            F.lit(fold.last_learned).alias("train_date_max"),
            F.lit(fold.scored.first).alias("validation_date_min"),
            F.lit(fold.scored.last).alias("validation_date_max"),
            F.sum(F.when(fold.learns, F.col("row_count"))).alias("train_rows"),
            F.sum(F.when(fold.scores, F.col("row_count"))).alias("validation_rows"),
        )
        for fold_number, fold in enumerate(timeline.folds, start=1)
    ]
    return counts_df.agg(F.array(*fold_structs).alias("folds")).select(
        F.inline("folds")
    )


def holdout_target_summary(counts_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Return the test set's target histogram. A holdout with very few distinct values cannot distinguish models."""
    global_window = Window.partitionBy()
    target = F.col(TARGET)
    row_count = F.col("row_count")
    histogram_df = (
        counts_df.filter(timeline.holdout.scores)
        .groupBy(TARGET)
        .agg(F.sum(row_count).alias("row_count"))
    )
    return histogram_df.withColumns(
        {
            "target_min": F.min(target).over(global_window),
            "target_max": F.max(target).over(global_window),
            "target_mean": F.sum(target * row_count).over(global_window)
            / F.sum(row_count).over(global_window),
            "distinct_values": F.count("*").over(global_window),
        }
    )


def sample_by_date(
    table: ModellingTable,
    train_rows: int = TRAIN_SAMPLE_ROWS,
    test_rows: int = TEST_SAMPLE_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Draw a deterministic sample stratified by date, dividing each split's sample size equally among its dates.

    Selects the rows with the lowest key hashes per date, regardless of partitioning. To avoid sorting all
    rows for a date, hashes are first counted in log2 buckets (tiers). Only the lowest tiers needed to fill
    the quota are ranked, and these contain at most about twice the quota.
    """
    timeline = table.timeline
    quotas = {
        TRAIN: max(1, train_rows // len(timeline.train)),
        TEST: max(1, test_rows // len(timeline.test)),
    }
    quota = map_lookup(F.col("side"), quotas)
    hashed_df = table.rows.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), *KEY), 1)
    )
    hashed_df = hashed_df.withColumn("tier", F.floor(F.log2(F.col("draw") + 1.0)))

    rows_in_lower_tiers = F.sum("count").over(
        Window.partitionBy("service_date").orderBy("tier")
    ) - F.col("count")
    cutoffs_df = (
        hashed_df.groupBy("service_date", "side", "tier")
        .count()
        .withColumn("needed", rows_in_lower_tiers < quota)
        .filter("needed")
        .groupBy("service_date")
        .agg(F.max("tier").alias("last_tier"))
    )
    # Small enough to broadcast: one row per date in the timeline.
    candidates_df = hashed_df.join(F.broadcast(cutoffs_df), "service_date").filter(
        "tier <= last_tier"
    )
    rank = F.row_number().over(Window.partitionBy("service_date").orderBy("draw", *KEY))
    return (
        candidates_df.withColumn("place", rank)
        .filter(F.col("place") <= quota)
        .select(*table.rows.columns)
    )
