"""Searches, lookups and edit requests against the stop and route catalogues."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopgrid.functions.text import strip_columns
from stopgrid.model import FeedModel
from stopgrid.operators import catalogue, stop_edits
from stopgrid.operators.catalogue import Page
from stopgrid.operators.keyed import lookup_join, with_key_exists_flag, union_all
from stopgrid.operators.service_days import active_service_dates
from stopgrid.settings import MAIN_INTERCHANGE, TYPICAL_WORKING_DAY
from stopgrid.sources.feed import Feed
from stopgrid.sources.schemas import STOP_TIMES, TRIPS
from stopgrid.sources.scratch import materialize

# A batch of requests, mapping each name to the keyword arguments of the operator that handles it.
Requests = Mapping[str, Mapping[str, Any]]

STOP_DAY_REQUESTS: Requests = {
    "by_date": {"day": TYPICAL_WORKING_DAY, "page": Page(limit=1000)},
    "by_stop": {"stop_id": MAIN_INTERCHANGE, "page": Page(offset=10)},
    "by_both": {"day": TYPICAL_WORKING_DAY, "stop_id": MAIN_INTERCHANGE},
}
STOP_SEARCHES: Requests = {
    "station": {"name": "gare", "page": Page(limit=1000)},
    "school": {"name": "École", "coordinate_status": "within_pdl_bbox"},
    "percent": {"name": "%"},
    "outside": {"coordinate_status": "outside_pdl_bbox", "page": Page(offset=5)},
}


def stop_day_lookup(
    spark: SparkSession, source: str, requests: Requests = STOP_DAY_REQUESTS
) -> DataFrame:
    """Return paginated daily stop supply filtered by date, stop or both, tagged with the ``request`` name.

    Only trips that serve a requested stop, or run on the date of a date-only request, are cleaned.
    Of their stop times, only those needed by a request are materialized.
    """
    model = FeedModel.open(spark, source)
    stop_ids = [
        params["stop_id"]
        for params in requests.values()
        if params.get("stop_id") is not None
    ]
    days = [
        params["day"]
        for params in requests.values()
        if params.get("stop_id") is None and params.get("day") is not None
    ]
    requested_dates = active_service_dates(model.service_date).filter(
        F.col("service_date").isin(list(map(catalogue.as_date, days)))
    )
    services = materialize(requested_dates.select("service_id").distinct())

    trips_on_dates = lookup_join(
        strip_columns(model.feed[TRIPS], "trip_id", "service_id"),
        services,
        "service_id",
        "left_semi",
    )
    trips_at_stops = strip_columns(model.feed[STOP_TIMES], "trip_id", "stop_id").filter(
        F.col("stop_id").isin(stop_ids)
    )
    trip_ids = union_all([trips_on_dates, trips_at_stops]).select("trip_id").distinct()
    calls = with_key_exists_flag(model.calls_of(trip_ids), "service_id", services)
    calls = materialize(
        calls.filter(F.col("service_id_known") | F.col("stop_id").isin(stop_ids))
    )
    tables = calls, model.service_date, model.stop
    return _union_responses(
        {
            name: catalogue.stop_days(*tables, **params)
            for name, params in requests.items()
        }
    )


def search_stops(
    spark: SparkSession, source: str, requests: Requests = STOP_SEARCHES
) -> DataFrame:
    """Return paginated stops filtered by name substring and coordinate status, tagged with the ``request`` name."""
    stop = FeedModel.open(spark, source).stop
    return _union_responses(
        {
            name: catalogue.search_stops(stop, **params)
            for name, params in requests.items()
        }
    )


def route_catalogue_page(
    spark: SparkSession, source: str, limit: int = 100, offset: int = 5
) -> DataFrame:
    """Return one page of routes, ordered by ID."""
    return catalogue.list_routes(
        FeedModel.open(spark, source).route, Page(limit, offset)
    )


def stop_lookups(spark: SparkSession, source: str) -> DataFrame:
    """Return the response to each logged single-stop lookup."""
    model = FeedModel.open(spark, source)
    return catalogue.answer_lookups(model.feed.stop_requests, model.stop)


def validate_stop_requests(spark: SparkSession, source: str) -> DataFrame:
    """Return each logged edit with its validation result and parsed fields."""
    return stop_edits.validate_requests(Feed(spark, source).stop_requests).drop(
        "requested_at"
    )


def stop_request_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each logged edit would be applied to the loaded stops, or why it would be rejected."""
    model = FeedModel.open(spark, source)
    validated = materialize(stop_edits.validate_requests(model.feed.stop_requests))
    referenced_stops = stop_edits.stops_in_use(model.stop_time, model.transfer)
    outcomes = stop_edits.decide_requests(validated, model.stop, referenced_stops)
    return outcomes.select("request_id", "http_method", "target_id", "outcome")


def _union_responses(pages: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(F.lit(name).alias("request"), "*") for name, df in pages.items()
    )
