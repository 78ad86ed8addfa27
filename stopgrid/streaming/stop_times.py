"""Clean the stop times of a large feed while it is still arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stopgrid.model import FeedModel
from stopgrid.operators import cleaning
from stopgrid.operators.keyed import detect_hot_keys, get_shuffle_partitions, union_all
from stopgrid.sources import history
from stopgrid.sources.scratch import materialize, materialize_all
from stopgrid.sources.storage import Location
from stopgrid.streaming.batches import BatchTables, start

FOLDER = "stop_time_stream"
ACCEPTED = "clean_stop_times"
QUARANTINE = "quarantine"
LAST_SEQUENCES = "last_sequences"

# Few enough for a task to sort them in memory.
LINES_PER_TASK = 500_000


def clean_stop_time_stream(
    lines: DataFrame, model: FeedModel, output: Location, interval: str | None = None
) -> StreamingQuery:
    """Append arriving raw stop times to the cleaned table or the quarantine, as batch cleaning would.

    Batches must come in ``line_no`` order; the rest of the feed is taken from ``model``. Each trip's last
    accepted sequence is remembered in a table rather than in per-key stream state, which would pass all
    lines of a trip through one task. It never expires, since a trip may go on any number of batches later.
    """
    tables = get_stop_time_tables(output)
    all_trips, all_stops = materialize_all(
        model.trip_index.drop("loaded_trip"), model.stop_ids
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        if tables.has(batch_id):
            return
        # Stored, the ids of a small batch are known to be few, so the large tables are filtered but not shuffled.
        trip_ids, stop_ids = materialize_all(
            *(cleaning.distinct_ids(batch, name) for name in ("trip_id", "stop_id"))
        )
        trips = all_trips.join(trip_ids, "trip_id", "left_semi")
        stops = all_stops.join(stop_ids, "stop_id", "left_semi")
        earlier = (
            [tables.read(LAST_SEQUENCES, history.entries_before(batch_id))]
            if batch_id
            else []
        )
        if earlier:
            reached = _get_max_sequence_per_trip(
                earlier[0].join(trip_ids, "trip_id", "left_semi")
            )
            trips = trips.drop("last_sequence").join(reached, "trip_id", "left")
        hot = detect_hot_keys(batch, "trip_id", "stop_id")
        screened = materialize(
            cleaning.validate_stop_times(
                batch, trips, stops, hot, _estimate_sort_partitions(batch)
            )
        )
        accepted = cleaning.accepted_stop_times(screened)
        rejected = cleaning.rejected_stop_times(screened)
        own = accepted.selectExpr("trip_id", "stop_sequence AS last_sequence")
        last_sequences = _get_max_sequence_per_trip(
            union_all([own, *earlier]) if history.is_complete(batch_id) else own
        )
        tables.append(
            batch_id,
            {ACCEPTED: accepted, QUARANTINE: rejected, LAST_SEQUENCES: last_sequences},
        )

    return start(lines, tables.folder, handle, interval)


def get_stop_time_tables(output: Location) -> BatchTables:
    """Holds ``clean_stop_times`` and ``quarantine``."""
    return BatchTables(output / FOLDER)


def _estimate_sort_partitions(batch: DataFrame) -> int | None:
    """A batch does not tell which files it came from, so its lines are counted. A small one needs no set number."""
    tasks = batch.count() // LINES_PER_TASK + 1
    return max(tasks, get_shuffle_partitions(batch)) if tasks > 1 else None


def _get_max_sequence_per_trip(sequences: DataFrame) -> DataFrame:
    return sequences.groupBy("trip_id").agg(
        F.max("last_sequence").alias("last_sequence")
    )
