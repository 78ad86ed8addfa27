"""Apply stop edits as they are logged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stopgrid.jobs.stop_maintenance import merge_requests, stops_in_use
from stopgrid.sources.scratch import materialize
from stopgrid.streaming.batches import start
from stopgrid.warehouse import Warehouse

FOLDER = "stop_edit_stream"


def merge_stop_edits(
    requests: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of the request log into the warehouse's stop table.

    The merge is idempotent and handles out-of-order requests, so duplicates, restarts and batch
    boundaries do not affect the result. The checkpoint is stored with the load, so after a new load the
    stream replays the log from the beginning.
    """
    referenced_stops = materialize(stops_in_use(warehouse))
    return start(
        requests,
        warehouse.load / FOLDER,
        lambda batch, _: merge_requests(warehouse, batch, referenced_stops),
        interval,
    )


def read_current_stops(warehouse: Warehouse) -> DataFrame:
    """Read the stop table with each stop's ``last_request_id`` (null if the stop has never been edited)."""
    stops = warehouse["stop"]
    return (
        stops
        if "last_request_id" in stops.columns
        else stops.withColumn("last_request_id", F.lit(None).cast("bigint"))
    )
