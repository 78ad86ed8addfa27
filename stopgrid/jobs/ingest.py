"""Ingest delivered files into tables, quarantining input that cannot be parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopgrid.operators import integrity, published_supply
from stopgrid.sources import deliveries, weather
from stopgrid.sources.feed import Feed
from stopgrid.sources.schemas import STOP_TIMES, TRIPS
from stopgrid.sources.scratch import materialize, resolve_output_dir
from stopgrid.sources.storage import Location


def delivered_stop_times_job(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse delivered stop time files into typed rows, regardless of column order, quoting and line endings.

    Rejected files and records with the wrong field count are quarantined. Returns the written rows.
    """
    files_df = deliveries.meant_for(Feed(spark, source).deliveries, STOP_TIMES)
    validated_df = materialize(deliveries.screen(files_df))
    output_dir = resolve_output_dir(spark, output) / "delivered_stop_times"
    return _publish(
        output_dir,
        deliveries.typed_stop_times(validated_df),
        quarantine=deliveries.refusals(validated_df),
    )


def weather_observations_job(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the weather downloads, keeping the most recently downloaded temperature per location and hour.

    Invalid files and lines are quarantined. Returns the written observations.
    """
    validated_df = materialize(weather.screen_lines(Feed(spark, source).weather_files))
    output_dir = resolve_output_dir(spark, output) / "weather_observations"
    return _publish(
        output_dir,
        weather.get_latest_observations(validated_df),
        quarantine=weather.rejected_lines(validated_df),
    )


def service_stop_departures_job(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count boardable departures per service, stop and period in the raw feed.

    Rows without a parseable hour are quarantined. Duplicate trip IDs are reported, since only
    their first occurrence is used. Returns the written counts.
    """
    feed = Feed(spark, source)
    return _publish(
        resolve_output_dir(spark, output) / "service_stop_departures",
        published_supply.service_stop_departures(feed[STOP_TIMES], feed[TRIPS]),
        quarantine=published_supply.lines_without_hour(feed[STOP_TIMES]),
        repeated_trips=integrity.duplicate_keys({TRIPS: feed[TRIPS]}),
    )


def _publish(
    output_dir: Location, df: DataFrame, **side_outputs: DataFrame
) -> DataFrame:
    with output_dir.publish() as version_dir:
        return version_dir.write_tables({"rows": df, **side_outputs})["rows"]
