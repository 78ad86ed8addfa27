"""Helpers for reshaping single-row aggregates into reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopgrid.operators.keyed import union_all


def aggregate_metrics(
    df: DataFrame, metrics: Mapping[str, Column], value_type: str = "bigint"
) -> DataFrame:
    """Compute all aggregates in one pass and return one ``metric``, ``value`` row for each."""
    values_df = df.agg(
        F.array(*(expr.cast(value_type) for expr in metrics.values())).alias("values")
    )
    return values_df.select(
        F.explode(F.map_from_arrays(F.lit(list(metrics)), "values")).alias(
            "metric", "value"
        )
    )


def aggregate_section_metrics(
    section_name: str, df: DataFrame, metrics: Mapping[str, Column]
) -> DataFrame:
    """Run ``aggregate_metrics`` and prepend a ``section`` column containing ``section_name``."""
    return aggregate_metrics(df, metrics).select(
        F.lit(section_name).alias("section"), "*"
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row."""
    union_df = union_all(summaries)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))
