from __future__ import annotations

import shutil
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from stopgrid.operators.keyed import HOT_KEY_SETTING
from stopgrid.session import build_session
from stopgrid.sources.schemas import FEED_FILES
from stopgrid.sources.scratch import intermediates_removed
from stopgrid.sources.storage import Location
from tests.support import run_sql, get_sample_feed_path, settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    with intermediates_removed():
        yield session


@pytest.fixture(scope="session")
def small_feed() -> str:
    return get_sample_feed_path("sf0.001")


@pytest.fixture(scope="session")
def medium_feed() -> str:
    return get_sample_feed_path("sf0.01")


@pytest.fixture(scope="session")
def skewed_feed(small_feed, tmp_path_factory) -> str:
    """The small feed, skewed so that a third of the rows share a trip, stop, service, route, shape or target stop."""

    def build_skew_sql(table: str, order_column: str, *columns: str) -> str:
        replacements = (
            f"if({order_column} % 3 = {remainder}, (SELECT mode({name} ORDER BY {name}) FROM {table}), {name}) AS {name}"
            for remainder, name in enumerate(columns)
        )
        return f"SELECT * REPLACE ({', '.join(replacements)}) FROM {table}"

    skew_queries = {
        "gtfs_stop_times": build_skew_sql(
            "gtfs_stop_times", "line_no", "trip_id", "stop_id"
        ),
        "gtfs_trips": build_skew_sql("gtfs_trips", "line_no", "service_id", "route_id"),
        "gtfs_shapes": build_skew_sql("gtfs_shapes", "line_no", "shape_id"),
        "stop_requests": build_skew_sql("stop_requests", "request_id", "stop_id"),
    }
    feed_dir = tmp_path_factory.mktemp("skewed_feed")
    for table in {file.table_name for file in FEED_FILES} - set(skew_queries):
        shutil.copyfile(f"{small_feed}/{table}.parquet", feed_dir / f"{table}.parquet")
    for table, sql in skew_queries.items():
        pq.write_table(run_sql(small_feed, sql), feed_dir / f"{table}.parquet")
    return str(feed_dir)


@pytest.fixture
def output(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "output"))


@pytest.fixture
def small_keys_are_hot(spark) -> Iterator[None]:
    with settings(spark, {HOT_KEY_SETTING: "5"}):
        yield


@pytest.fixture(params=["plain", "hot"])
def either_plan(request) -> None:
    """Run a test twice: with the default query plans and with hot-key handling."""
    if request.param == "hot":
        request.getfixturevalue("small_keys_are_hot")
