"""Helpers for ``foreachBatch`` streaming queries with exactly-once output."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stopgrid.errors import OutputNotPublishedError
from stopgrid.sources.scratch import intermediates_removed
from stopgrid.sources.storage import PUBLISHED_MARKER, Location


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark would skip a file that is a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(input_dir)


def start(
    stream: DataFrame,
    output_dir: Location,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, every ``interval`` or, if unset, until available data is processed.

    The checkpoint is stored under ``output_dir``. After a restart, Spark replays the unfinished batch.
    """

    def process_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with intermediates_removed():
            process_batch(batch, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", (output_dir / "progress").path
    )
    return writer.trigger(**trigger).foreachBatch(process_batch_with_cleanup).start()


@dataclass(frozen=True)
class BatchTables:
    """Append-only tables with one directory per micro-batch. All tables in a batch are committed atomically."""

    folder: Location

    def has(self, batch_id: int) -> bool:
        return bool(self._batch(batch_id).versions())

    def append(self, batch_id: int, tables: Mapping[str, DataFrame]) -> None:
        with self._batch(batch_id).publish() as version:
            version.write_tables(tables)

    def batches(self) -> list[Location]:
        """Return the paths of committed batches in batch ID order."""
        return [
            marker.parent
            for marker in self.folder.glob(f"batch-*/v*/{PUBLISHED_MARKER}")
        ]

    def read(self, name: str, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read a table from the given batches, or from all committed batches by default."""
        batches = (
            self._some_batches()
            if batch_ids is None
            else [self._batch(batch_id).latest() for batch_id in batch_ids]
        )
        return self.folder.spark.read.parquet(
            *((batch / name).path for batch in batches)
        )

    def read_latest(self, name: str) -> DataFrame:
        """Read the latest snapshot of a table that every batch writes in full."""
        return (self._some_batches()[-1] / name).read_table()

    def _some_batches(self) -> list[Location]:
        if batches := self.batches():
            return batches
        raise OutputNotPublishedError(f"no batch has been stored in {self.folder.path}")

    def _batch(self, batch_id: int) -> Location:
        return self.folder / f"batch-{batch_id:010d}"
