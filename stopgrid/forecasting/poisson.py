"""Boosted trees with Poisson loss for count data, which Spark ML does not provide.

The model is multiplicative: each prediction starts from the row's recent profile, and each tree scales it.
Fitting a regression tree to ``actual / expected``, weighted by ``expected``, gives the same splits as a Newton
step on the Poisson loss. Each leaf predicts ``sum(actual) / sum(expected)``, the exact optimal factor.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopgrid.concurrency import run_concurrently
from stopgrid.forecasting.boosting import repartition_deterministically
from stopgrid.forecasting.modelling_table import SEED
from stopgrid.forecasting.profiles import (
    FEATURES,
    build_features,
    build_rolling_training_set,
)
from stopgrid.operators.grid import GRID_KEY
from stopgrid.operators.keyed import lookup_join, repartition_for_fanout
from stopgrid.settings import Study
from stopgrid.sources.scratch import checkpoint, materialize

METHOD = "poisson_boosting"

# Lower bound on initial predictions, since multiplicative updates cannot change a zero.
MIN_PREDICTION = 0.01
# Each tree's factor is clipped to [1 / MAX_FACTOR, MAX_FACTOR].
MAX_FACTOR = 20.0


@dataclass(frozen=True)
class PoissonBooster:
    """Poisson boosting with the tree count chosen by early stopping on the last ``validation_days`` of training data.

    Training stops when ``patience`` consecutive trees fail to reduce validation deviance by the relative ``tolerance``.
    """

    max_trees: int = 300
    max_depth: int = 5
    learning_rate: float = 0.8
    validation_days: int = 7
    patience: int = 2
    tolerance: float = 0.01

    def fit(self, df: DataFrame) -> list[DecisionTreeRegressionModel]:
        """Fit trees that predict ``departures`` from ``FEATURES``.

        For rows with identical features, the loss depends only on their count and total, so they are aggregated
        before training. Two models are trained concurrently: a tuning model that holds out the validation days
        for early stopping, and the final model, which uses all rows.
        """
        max_date = df.agg(F.max("service_date")).first()[0]
        if max_date is None:
            return []
        is_validation = (
            F.col("service_date") > max_date - timedelta(days=self.validation_days)
        ).alias("validates")
        aggregated_df = df.groupBy(*FEATURES, is_validation).agg(
            F.count("*").alias("rows"), F.avg("departures").alias("actual")
        )
        tuning_df = final_df = checkpoint(
            _init_predictions(
                repartition_deterministically(aggregated_df, [*FEATURES, "validates"])
            ).drop(*FEATURES)
        )

        trees: list[DecisionTreeRegressionModel] = []
        best_num_trees, best_deviance = 0, math.inf
        while len(trees) < min(self.max_trees, best_num_trees + self.patience):
            boost_steps = partial(self._boost, tuning_df, ~F.col("validates")), partial(
                self._boost, final_df, F.lit(True)
            )
            (_, tuning_df), (tree, final_df) = run_concurrently(
                df.sparkSession, boost_steps
            )
            trees.append(tree)
            if (
                deviance := _deviance(tuning_df.filter("validates"))
            ) < best_deviance * (1 - self.tolerance):
                best_num_trees = len(trees)
                best_deviance = deviance
        return trees[:best_num_trees]

    def predict(
        self, trees: list[DecisionTreeRegressionModel], df: DataFrame
    ) -> DataFrame:
        """Add the expected count as ``prediction``, scoring each distinct feature combination only once."""
        distinct_df = _init_predictions(
            repartition_for_fanout(df.select(*FEATURES).distinct(), *FEATURES)
        )
        for tree in trees:
            distinct_df = self._apply(tree, distinct_df)
        join_key = F.struct(*FEATURES).alias("cell")
        predictions_df = materialize(distinct_df.select(join_key, "prediction"))
        return lookup_join(
            df.select("*", join_key), predictions_df, "cell", "left"
        ).drop("cell")

    def _boost(
        self, df: DataFrame, train_filter: Column
    ) -> tuple[DecisionTreeRegressionModel, DataFrame]:
        """Fit one tree on the rows matching ``train_filter`` and return it with updated predictions for all rows."""
        regressor = DecisionTreeRegressor(
            weightCol="weight",
            predictionCol="factor",
            maxDepth=self.max_depth,
            seed=SEED,
        )
        expected = F.col("prediction")
        training_cols = {
            "label": F.col("actual") / expected,
            "weight": F.col("rows") * expected,
        }
        tree = regressor.fit(df.filter(train_filter).withColumns(training_cols))
        return tree, checkpoint(self._apply(tree, df))

    def _apply(self, tree: DecisionTreeRegressionModel, df: DataFrame) -> DataFrame:
        factor = F.least(F.greatest("factor", F.lit(1 / MAX_FACTOR)), F.lit(MAX_FACTOR))
        updated_prediction = F.col("prediction") * factor**self.learning_rate
        return (
            tree.transform(df)
            .withColumn("prediction", updated_prediction)
            .drop("factor")
        )


DEFAULT_BOOSTER = PoissonBooster()


def poisson_forecast(
    series_df: DataFrame, study: Study, booster: PoissonBooster = DEFAULT_BOOSTER
) -> DataFrame:
    """Fit on the rolling training set and forecast the grid's test rows from their recent profiles."""
    trees = booster.fit(build_rolling_training_set(series_df, study))
    forecast_df = booster.predict(
        trees, build_features(series_df, study, study.test, study.recent)
    )
    return forecast_df.selectExpr(
        *GRID_KEY, "departures", "is_holiday OR is_bridge AS is_special", "prediction"
    )


def _init_predictions(df: DataFrame) -> DataFrame:
    profile = F.when(F.col("is_holiday"), F.col("r_dim")).otherwise(F.col("r_type"))
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(df)
    return assembled_df.withColumn(
        "prediction", F.greatest(profile, F.lit(MIN_PREDICTION))
    )


def _deviance(aggregated_df: DataFrame) -> float:
    """Return the mean reducible Poisson deviance per row, rounded so that negligible values become 0."""
    actual = F.col("actual")
    expected = F.col("prediction")
    half_deviance = (
        F.when(actual > 0, actual * F.log(actual / expected)).otherwise(0)
        - actual
        + expected
    )
    return (
        aggregated_df.agg(
            F.round(F.sum(2 * F.col("rows") * half_deviance) / F.sum("rows"), 4)
        ).first()[0]
        or 0.0
    )
