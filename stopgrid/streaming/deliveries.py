"""Validate and stage delivered feed files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stopgrid.sources import deliveries
from stopgrid.sources.scratch import materialize
from stopgrid.sources.storage import Location
from stopgrid.streaming.batches import BatchTables, start

FOLDER = "delivery_stream"
QUARANTINE, TOTALS = "quarantine", "totals"

_TOTALS_KEY_COLUMNS = ("sender", "received_date")


def ingest_deliveries(
    files: DataFrame, output: Location, interval: str | None = None
) -> StreamingQuery:
    """Append each incoming file's records to the staging table for its type, or quarantine it, exactly once.

    Running totals per sender and day are written in the same commit. Late-arriving files are never dropped.
    """
    tables = get_delivery_tables(output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if tables.has(batch_id):
            return
        validated = materialize(deliveries.screen(batch))
        counts = _count_deliveries(validated)
        if batch_id:
            counts = counts.unionByName(tables.read(TOTALS, [batch_id - 1]))
        totals = counts.groupBy(*_TOTALS_KEY_COLUMNS).agg(
            *(
                F.sum(name).alias(name)
                for name in counts.columns
                if name not in _TOTALS_KEY_COLUMNS
            )
        )
        staged = {
            file.name: deliveries.staged_records(validated, file)
            for file in deliveries.DELIVERABLE
        }
        tables.append(
            batch_id,
            {**staged, QUARANTINE: deliveries.refusals(validated), TOTALS: totals},
        )

    return start(files, tables.folder, process_batch, interval)


def get_delivery_tables(output: Location) -> BatchTables:
    """Return the stream's output tables: ``stop_times``, ``calendar_dates`` and ``quarantine``."""
    return BatchTables(output / FOLDER)


def read_delivery_totals(output: Location) -> DataFrame:
    """Read running counts of accepted and rejected files, and staged and ragged records, per sender and UTC day."""
    return get_delivery_tables(output).read_latest(TOTALS)


def _count_deliveries(validated: DataFrame) -> DataFrame:
    return validated.selectExpr(
        "substring_index(file_name, '/', 1) AS sender",
        "date_from_unix_date(int(floor(unix_seconds(received_at) / 86400))) AS received_date",
        "if(record_no = 0, 1L, 0L) AS accepted_files",
        "if(record_no IS NULL, 1L, 0L) AS refused_files",
        "if(record_no > 0 AND reject_reason IS NULL, 1L, 0L) AS staged_records",
        f"if(reject_reason = '{deliveries.RAGGED_RECORD}', 1L, 0L) AS ragged_records",
    )
