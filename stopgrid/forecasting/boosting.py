"""Spark ML gradient-boosted trees, with tree count and coordinate bins tuned by time-series cross-validation.

Spark's trees split coordinates only at bin boundaries. Binning first and aggregating identical rows into
weighted rows is equivalent under squared loss, and greatly reduces the input to the hundreds of passes
that training requires.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopgrid.concurrency import run_concurrently
from stopgrid.forecasting.modelling_table import (
    CATEGORIES,
    COORDINATES,
    FEATURES,
    SEED,
    TARGET,
    ModellingTable,
)
from stopgrid.forecasting.timeline import Split
from stopgrid.forecasting.tuning import Tuned
from stopgrid.operators.keyed import lookup_join, repartition_for_fanout
from stopgrid.sources.scratch import checkpoint, materialize

# Each training pass is a Spark job, so tasks need enough rows to outweigh the scheduling overhead.
FEWEST_CELLS_PER_TASK = 50_000
MOST_CELLS_PER_TASK = 2_000_000

# Quantizing coordinates to about ten metres keeps cardinality low enough for exact quantiles, even worldwide.
_STEPS_PER_DEGREE = 10_000

_ENCODED_COLUMNS = [f"{name}_code" for name in FEATURES]


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient boosting with squared loss. ``bins`` is tuned by cross-validating models with ``pilot_trees`` trees."""

    name: str = "boosted_trees"
    sizes: tuple[int, ...] = (80, 120)
    max_depth: int = 4
    bins: tuple[int, ...] = (32, 256)
    pilot_trees: int = 10

    def tune(self, table: ModellingTable) -> Tuned:
        spark = table.rows.sparkSession
        folds = table.timeline.folds
        holdout = table.timeline.holdout

        def cross_validate(
            weighted_df: DataFrame, bins: int, num_trees: int
        ) -> list[list[float]]:
            """Return each fold's validation MAE after every boosting iteration."""

            def evaluate_fold(fold: Split) -> list[float]:
                model = self._fit(
                    _aggregate_training_rows(weighted_df, fold), bins, num_trees
                )
                return model.evaluateEachIteration(
                    _assemble_features(weighted_df.filter(fold.scores)), "absolute"
                )

            return run_concurrently(
                spark, [partial(evaluate_fold, fold) for fold in folds]
            )

        def run_pilot(bins: int) -> tuple[DataFrame, DataFrame, list[float]]:
            encoded_df = _encode_features(
                table.rows, table.rows.filter(folds[0].learns), bins
            )
            weighted_df = materialize(
                _aggregate_weighted_rows(encoded_df.filter(holdout.learns), folds)
            )
            return (
                encoded_df,
                weighted_df,
                [
                    errors[-1]
                    for errors in cross_validate(weighted_df, bins, self.pilot_trees)
                ],
            )

        pilot_results = dict(
            zip(
                self.bins,
                run_concurrently(
                    spark, [partial(run_pilot, bins) for bins in self.bins]
                ),
            )
        )
        errors_by_bins = {bins: errors for bins, (*_, errors) in pilot_results.items()}
        bins = Tuned.best_of(errors_by_bins)
        encoded_df, weighted_df, _ = pilot_results[bins]

        # The largest tree count usually performs best, so fit its final model concurrently with cross-validation.
        max_trees = max(self.sizes)
        fit_final = partial(
            self._fit, _aggregate_training_rows(weighted_df, holdout), bins
        )
        model, error_curves = run_concurrently(
            spark,
            [
                partial(fit_final, max_trees),
                partial(cross_validate, weighted_df, bins, max_trees),
            ],
        )
        fold_errors = {
            num_trees: [errors[num_trees - 1] for errors in error_curves]
            for num_trees in self.sizes
        }
        num_trees = Tuned.best_of(fold_errors)
        predictions_df = _predict(
            model if num_trees == max_trees else fit_final(num_trees),
            encoded_df.filter(holdout.scores),
        )
        return Tuned.of(
            self.name,
            num_trees,
            fold_errors,
            predictions_df,
            bins=bins,
            pilot_fold_mae_by_bins=errors_by_bins,
        )

    def _fit(
        self, train_df: DataFrame, bins: int, num_trees: int
    ) -> GBTRegressionModel:
        booster = GBTRegressor(
            weightCol="weight",
            maxIter=num_trees,
            maxDepth=self.max_depth,
            maxBins=bins,
            seed=SEED,
        )
        return booster.fit(train_df)


def repartition_deterministically(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Repartition and sort by key so that row order depends only on the data and seeded fits are reproducible."""
    df = checkpoint(df)
    row_count = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(row_count // FEWEST_CELLS_PER_TASK + 1, parallelism),
        row_count // MOST_CELLS_PER_TASK + 1,
    )
    return df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)


def _predict(model: GBTRegressionModel, df: DataFrame) -> DataFrame:
    """Add a ``prediction`` column, scoring each distinct combination of encoded features only once."""
    join_key = F.struct(*_ENCODED_COLUMNS).alias("cell")
    predictions_df = model.transform(
        _assemble_features(
            repartition_for_fanout(
                df.select(*_ENCODED_COLUMNS).distinct(), *_ENCODED_COLUMNS
            )
        )
    )
    return lookup_join(
        df.select("*", join_key),
        materialize(predictions_df.select(join_key, "prediction")),
        "cell",
    )


def _encode_features(df: DataFrame, train_df: DataFrame, bins: int) -> DataFrame:
    """Add an integer code for each feature. Coordinates are binned by departure-weighted quantiles of ``train_df``."""
    probabilities = ", ".join(str(i / bins) for i in range(1, bins))
    quantile_exprs = (
        f"percentile(floor({name} * {_STEPS_PER_DEGREE}), array({probabilities}), departures)"
        for name in COORDINATES
    )
    locations_df = train_df.groupBy(*COORDINATES).agg(F.sum(TARGET).alias("departures"))
    edges = [
        _bin_edges(quantiles)
        for quantiles in locations_df.selectExpr(*quantile_exprs).first()
    ]
    bucketizer = Bucketizer(
        splitsArray=edges,
        inputCols=COORDINATES,
        outputCols=[f"{name}_code" for name in COORDINATES],
    )
    # Unknown categories are encoded as 0.
    codes = {
        f"{name}_code": F.array_position(F.lit(values), F.col(name))
        for name, values in CATEGORIES.items()
    }
    codes |= {f"{name}_code": F.col(name) for name in ("day_of_week", "month")}
    return bucketizer.transform(df).withColumns(codes)


def _bin_edges(quantiles: Sequence[float]) -> list[float]:
    """Convert quantiles to bin edges in degrees.

    A repeated quantile marks an interchange with more than one bin's share of departures, which gets its own bin.
    """
    edges = {
        *quantiles,
        *(
            quantile + 1
            for quantile, next_quantile in pairwise(quantiles)
            if quantile == next_quantile
        ),
    }
    return [-math.inf, *(edge / _STEPS_PER_DEGREE for edge in sorted(edges)), math.inf]


def _assemble_features(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector, with metadata marking categories as nominal and bins as numeric (ordered)."""
    ml_attrs = dict.fromkeys(_ENCODED_COLUMNS, {"type": "numeric"})
    ml_attrs |= {
        f"{name}_code": {"type": "nominal", "num_vals": len(values) + 1}
        for name, values in CATEGORIES.items()
    }
    for name, ml_attr in ml_attrs.items():
        df = df.withMetadata(name, {"ml_attr": ml_attr})
    return VectorAssembler(inputCols=_ENCODED_COLUMNS, outputCol="features").transform(
        df
    )


def _aggregate_weighted_rows(
    encoded_df: DataFrame, folds: Sequence[Split]
) -> DataFrame:
    """Round dates up to the nearest fold boundary, then aggregate identical rows with their count as ``weight``."""
    end_dates = sorted(
        {day for fold in folds for day in (fold.last_learned, fold.scored.last)}
    )
    date_bucket = F.coalesce(
        *(F.when(F.col("service_date") <= end, end) for end in end_dates)
    ).alias("service_date")
    return encoded_df.groupBy(
        date_bucket, *_ENCODED_COLUMNS, F.col(TARGET).alias("label")
    ).agg(F.count("*").alias("weight"))


def _aggregate_training_rows(weighted_df: DataFrame, split: Split) -> DataFrame:
    """Aggregate the split's training rows by features into a weighted mean label and a total weight.

    Under squared loss, this is equivalent to training on the individual rows.
    """
    weighted_mean = F.sum(F.col("label") * F.col("weight")) / F.sum("weight")
    train_df = (
        weighted_df.filter(split.learns)
        .groupBy(*_ENCODED_COLUMNS)
        .agg(weighted_mean.alias("label"), F.sum("weight").alias("weight"))
    )
    return checkpoint(
        _assemble_features(
            repartition_deterministically(train_df, _ENCODED_COLUMNS)
        ).select("features", "label", "weight")
    )
