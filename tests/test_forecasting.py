"""Check train/test splits against brute-force results and model accuracy on held-out dates."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F
from stopgrid.forecasting import comparison
from stopgrid.forecasting.calendar_baselines import BASELINES
from stopgrid.forecasting.modelling_table import (
    KEY,
    TARGET,
    ModellingTable,
    sample_by_date,
)
from stopgrid.forecasting.poisson import poisson_forecast
from stopgrid.functions.timetable import PERIOD_NAMES
from stopgrid.operators.grid import GRID_KEY
from stopgrid.plans import forecast, forecast_sql, holdout, holdout_sql
from stopgrid.settings import DEFAULT_STUDY
from tests.support import (
    assert_matches_sql,
    make_df,
    collect_dict,
    run_sql,
    collect_sorted,
)

START_DATE = date(2025, 4, 7)


def make_dates_df(spark, num_days: int):
    return spark.range(num_days).select(
        F.date_add(F.lit(START_DATE), F.col("id").cast("int")).alias("service_date")
    )


def make_modelling_table(spark, test_factor: int = 1) -> ModellingTable:
    """Build 20 days of synthetic supply that is higher at northern stops and in the peak, and lower at weekends."""
    rows = []
    for day_offset in range(20):
        day = START_DATE + timedelta(days=day_offset)
        factor = test_factor if day_offset > 15 else 1
        for stop in range(30):
            for period, base_departures in (("morning_peak", 6), ("midday", 2)):
                departures = (
                    base_departures
                    * (1 + stop // 15)
                    // (2 if day.weekday() >= 5 else 1)
                )
                rows.append(
                    (day, str(stop), period, "within_pdl_bbox", departures * factor)
                )
    rows += [
        (day, "30", "midday", "outside_pdl_bbox", 3),
        (day, "30", "never seen", "outside_pdl_bbox", 3),
    ]
    schema = f"service_date date, stop_id string, time_period string, coordinate_status string, {TARGET} bigint"
    coordinates = [
        (str(stop), 47 + stop / 100, -1 - stop % 2 / 100) for stop in range(31)
    ]
    stops_df = make_df(
        spark, "stop_id string, stop_lat double, stop_lon double", coordinates
    )
    return ModellingTable.build(make_df(spark, schema, rows).join(stops_df, "stop_id"))


@pytest.fixture(scope="module")
def table(spark) -> ModellingTable:
    return make_modelling_table(spark)


def test_sample_by_date_fills_quotas_regardless_of_partitioning(table):
    def collect_sample(df, seed=42):
        return collect_sorted(
            sample_by_date(
                ModellingTable(df, table.timeline), 16 * 7 + 5, 4 * 61, seed
            ),
            *KEY,
        )

    sample = collect_sample(table.rows)
    assert list(Counter(day for day, *_ in sample).values()) == [7] * 16 + [
        60,
        60,
        60,
        61,
    ]
    assert len(set(sample)) == len(sample)
    assert (
        collect_sample(table.rows.repartition(5))
        == sample
        != collect_sample(table.rows, seed=43)
    )


def test_feed_sample_is_subset_and_preserves_period_distribution(spark, small_feed):
    sample_df = holdout.sample_by_date(spark, small_feed)
    features = (
        run_sql(small_feed, holdout_sql.FORECAST_FEATURES)
        .select(sample_df.columns)
        .to_pylist()
    )
    sampled_rows = set(collect_sorted(sample_df))
    all_rows = {tuple(row.values()) for row in features}
    assert sampled_rows < all_rows
    proportions = [
        [
            fmean(period == name for _, _, period, split, _ in rows if split == "train")
            for name in PERIOD_NAMES
        ]
        for rows in (sampled_rows, all_rows)
    ]
    assert proportions[0] == pytest.approx(proportions[1], abs=0.03)


def series_with_halved_bridge_days(spark, test_factor: int = 1):
    def compute_departures(base_departures: int, day) -> int:
        day_weight = (
            2
            if day.is_bridge
            else {"ouvre": 4, "samedi": 2, "dimanche_ferie": 1}[day.day_type]
        )
        return (
            base_departures
            * day_weight
            * (test_factor if day.service_date in DEFAULT_STUDY.test else 1)
        )

    rows = [
        (
            str(stop),
            period,
            [
                compute_departures(stop * period_index % 5, day)
                for day in DEFAULT_STUDY.days()
            ],
        )
        for stop in range(12)
        for period_index, period in enumerate(PERIOD_NAMES)
    ]
    return make_df(
        spark, "stop_id string, time_period string, series array<bigint>", rows
    )


def test_poisson_boosting_learns_bridge_day_effect_without_test_leakage(spark):
    forecast_df = poisson_forecast(series_with_halved_bridge_days(spark), DEFAULT_STUDY)
    rows = collect_sorted(forecast_df, *GRID_KEY, "departures", "prediction")
    assert len(rows) == 12 * 7 * 35
    assert [row[-1] for row in rows] == pytest.approx(
        [row[-2] for row in rows], rel=0.1, abs=0.05
    )

    scaled_test_df = poisson_forecast(
        series_with_halved_bridge_days(spark, test_factor=9), DEFAULT_STUDY
    )
    assert [
        row[-1] for row in collect_sorted(scaled_test_df, *GRID_KEY, "prediction")
    ] == pytest.approx([row[-1] for row in rows])


def test_compare_methods_prefers_simpler_method_when_tied_at_three_decimals(spark):
    schema = "departures int, is_special boolean, " + ", ".join(
        f"{name} double" for name in BASELINES
    )
    baselines_df = make_df(spark, schema, [(0, False, 2.0, 1.0, 0.5004, 0.5001)])
    boosted_df = make_df(
        spark,
        "departures int, is_special boolean, prediction double",
        [(0, False, 0.5)],
    )
    comparison_df = comparison.compare_methods(baselines_df, boosted_df)
    assert collect_sorted(
        comparison_df.filter("retained"), "method", "mae_special"
    ) == [("b_cal_recent", None)]
    assert (
        collect_dict(comparison_df, "method", "error_ratio")["poisson_boosting"] == 4.0
    )


def test_forecast_comparison_scores_match_individual_queries(spark, small_feed):
    comparison_df = forecast.forecast_comparison(spark, small_feed)
    expected_sql = (
        f"SELECT * EXCLUDE (row_count) FROM ({forecast_sql.CALENDAR_FORECAST_SCORES})"
    )
    assert_matches_sql(
        comparison_df.filter("method_order < 5").select("method", *comparison.SCORES),
        small_feed,
        expected_sql,
    )

    rows = collect_sorted(
        forecast.poisson_boosting_forecast(spark, small_feed),
        "departures",
        "prediction",
    )
    train_mean = fmean(
        run_sql(small_feed, forecast_sql.ROLLING_TRAINING_SET)["departures"].to_pylist()
    )
    mae = fmean(abs(actual - predicted) for actual, predicted in rows)
    assert collect_dict(comparison_df, "method", "mae")[
        "poisson_boosting"
    ] == pytest.approx(mae)
    assert mae < fmean(abs(actual - train_mean) for actual, _ in rows) / 2
