"""Queries that compare a new feed edition with the previous one.

``later`` is the new edition's directory. If omitted, ``source`` holds both, with the new tables prefixed ``next_``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stopgrid.concurrency import run_concurrently
from stopgrid.model import FeedModel
from stopgrid.operators import editions, published_supply
from stopgrid.settings import DEFAULT_STUDY
from stopgrid.sources.feed import Feed
from stopgrid.sources.schemas import CALENDAR_DATES, STOP_TIMES, STOPS, TRIPS
from stopgrid.sources.scratch import materialize_all
from stopgrid.study import STUDY_COLUMNS


def feed_version_changes(
    spark: SparkSession, source: str, later: str | None = None
) -> DataFrame:
    """Return the stops and routes that gain or lose departures on dates fully covered by both editions."""

    def summarise_feed(feed: Feed) -> tuple[DataFrame, DataFrame, Row]:
        departures, active_days = materialize_all(
            published_supply.route_stop_departures(feed[STOP_TIMES], feed[TRIPS]),
            published_supply.active_days(feed[CALENDAR_DATES]),
        )
        daily = published_supply.daily_departures(
            departures, active_days, DEFAULT_STUDY.window
        )
        return (
            departures,
            active_days,
            published_supply.feed_horizon(daily, DEFAULT_STUDY.window).first(),
        )

    summaries = run_concurrently(
        spark,
        [
            partial(summarise_feed, feed)
            for feed in Feed.editions(spark, source, later, STUDY_COLUMNS)
        ],
    )
    in_old_horizon, in_new_horizon = (
        F.col("service_date").between(horizon.first_full_date, horizon.last_full_date)
        for *_, horizon in summaries
    )
    return editions.supply_changes(
        *(
            (departures, active_days.filter(in_old_horizon & in_new_horizon))
            for departures, active_days, _ in summaries
        )
    )


def stop_changes(
    spark: SparkSession, source: str, later: str | None = None
) -> DataFrame:
    """Return the stops added, removed, renamed or moved in the new edition, so signs and maps can be updated."""
    return editions.stop_changes(
        *(feed[STOPS] for feed in Feed.editions(spark, source, later))
    )


def duplicated_trips(
    spark: SparkSession, source: str, later: str | None = None
) -> DataFrame:
    """Find trips duplicated on the same service date in the new edition, which inflate its supply."""
    model = FeedModel(Feed.editions(spark, source, later)[1])
    return editions.duplicated_trips(
        model.calls, model.service_date, hot=bool(model.hot_ids["trip_id"])
    )
