"""Plans for the typed tables of the relational model, computed from a raw feed without being stored.

Deduplication keeps the first valid row per key, so an invalid row never displaces a later valid one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopgrid.model import FeedModel


def agency(spark: SparkSession, source: str) -> DataFrame:
    """Return agencies with a name and a time zone."""
    return FeedModel.open(spark, source).agency


def route(spark: SparkSession, source: str) -> DataFrame:
    """Return routes with a long name, a supported route type and a reference to a loaded agency."""
    return FeedModel.open(spark, source).route


def stop(spark: SparkSession, source: str) -> DataFrame:
    """Return named stops with valid coordinates and codes, including those outside the region."""
    return FeedModel.open(spark, source).stop


def service_date(spark: SparkSession, source: str) -> DataFrame:
    """Return the exception type for each service and valid date: 1 (service runs) or 2 (service removed)."""
    return FeedModel.open(spark, source).service_date


def trip(spark: SparkSession, source: str) -> DataFrame:
    """Return trips that have valid codes and reference a loaded route and a known service."""
    return FeedModel.open(spark, source).trip


def stop_time(spark: SparkSession, source: str) -> DataFrame:
    """Return cleaned stop times that have a positive sequence and valid codes and reference a loaded trip and stop."""
    return FeedModel.open(spark, source).stop_time


def transfer(spark: SparkSession, source: str) -> DataFrame:
    """Return directed transfers between loaded stops."""
    return FeedModel.open(spark, source).transfer
