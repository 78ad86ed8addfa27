"""Maintain daily departure totals from a stream of calendar lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stopgrid.functions.measures import zero_if_null
from stopgrid.operators.published_supply import active_days
from stopgrid.sources.scratch import materialize
from stopgrid.sources.storage import Location
from stopgrid.streaming.batches import start

FOLDER = "calendar_stream"
TOTALS = "daily_departures"

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def track_daily_departures(
    calendar_lines: DataFrame,
    service_departures: DataFrame,
    output: Location,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish the active service count and total departures per date after every batch of raw calendar lines.

    ``service_departures`` holds the ``departures`` of each ``service_id``. Lines are deduplicated by service and
    date, however far apart they arrive. There is no watermark because timetable data is never considered late,
    so the deduplication state is kept off-heap in RocksDB.
    """
    service_totals = materialize(
        service_departures.groupBy("service_id").agg(
            F.sum("departures").alias("departures")
        )
    )
    totals = (
        active_days(calendar_lines)
        .join(service_totals, "service_id", "left")
        .groupBy("service_date")
        .agg(
            F.count("*").alias("service_count"),
            F.sum(zero_if_null("departures")).alias("departures"),
        )
    )

    def publish_totals(snapshot: DataFrame, _batch_id: int) -> None:
        with (output / FOLDER).publish() as version:
            (version / TOTALS).write_table(snapshot)

    # A query copies the session config at startup, so the original provider can be restored right away.
    conf = calendar_lines.sparkSession.conf
    original_provider = conf.get(_STATE_STORE_SETTING)
    conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        return start(
            totals, output / FOLDER, publish_totals, interval, output_mode="complete"
        )
    finally:
        conf.set(_STATE_STORE_SETTING, original_provider)


def read_latest_totals(output: Location) -> DataFrame:
    return ((output / FOLDER).latest() / TOTALS).read_table()
