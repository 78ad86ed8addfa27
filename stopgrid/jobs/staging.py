"""Convert a folder of feed text files to Parquet tables, so that downstream jobs do not reparse the text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopgrid.sources.feed import Feed
from stopgrid.sources.schemas import FEED_FILES, STOP_TIMES
from stopgrid.sources.scratch import resolve_output_dir
from stopgrid.sources.storage import Location

FOLDER = "staging"


def stage_feed_job(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stage the nine feed files as tables of string columns, preserving all values and the record order.

    Returns the staged stop times with a 1-based ``record_no``. Fails on a missing file, a missing
    required column or an unknown column.
    """
    staged_feed = stage_feed(Feed(spark, source), resolve_output_dir(spark, output))
    return staged_feed[STOP_TIMES].withColumnRenamed("line_no", "record_no")


def stage_feed(feed: Feed, output: Location) -> Feed:
    """Write the feed's tables and any weather files, and return a ``Feed`` backed by the staged data."""
    feed.require(*FEED_FILES, strict=True)
    tables = {f"{file.table_name}.parquet": feed[file] for file in FEED_FILES}
    if not feed.weather_files.isEmpty():
        tables["weather_files.parquet"] = feed.weather_files
    with (output / FOLDER).publish() as version_dir:
        version_dir.write_tables(tables)
    return Feed(feed.spark, version_dir.path)
