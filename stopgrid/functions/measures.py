"""Small aggregate expressions. Metrics evaluate to null on empty input."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def map_lookup(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up ``key`` in a small static mapping, returning null if absent. Values may be literals or columns."""
    return F.coalesce(
        *(F.when(key == map_key, value) for map_key, value in mapping.items()),
        F.lit(None),
    )


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows that satisfy the condition."""
    return F.avg(condition.cast("double"))


def mean_absolute_error(error: Column) -> Column:
    return F.avg(F.abs(error))


def root_mean_squared_error(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def regression_scores(actual: Column, prediction: Column) -> list[Column]:
    """Return ``row_count``, ``mae``, ``rmse`` and ``r2`` aggregates. ``r2`` is null if all actual values are equal."""
    error = prediction - actual
    unexplained_variance_ratio = F.try_divide(F.avg(error * error), F.var_pop(actual))
    return [
        F.count("*").alias("row_count"),
        mean_absolute_error(error).alias("mae"),
        root_mean_squared_error(error).alias("rmse"),
        F.when(F.min(actual) < F.max(actual), 1 - unexplained_variance_ratio).alias(
            "r2"
        ),
    ]
