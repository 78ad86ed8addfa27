"""Store intermediate results in a shared scratch directory so they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stopgrid.concurrency import run_concurrently
from stopgrid.errors import StopgridError
from stopgrid.session import is_local_mode
from stopgrid.sources.storage import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SMALL_ROW_GROUPS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
    "parquet.enable.dictionary": "false",
}

_SCRATCH_DIR_LOCK = threading.Lock()
_cleanup_dirs: ContextVar[list[Location]] = ContextVar("removable")


def get_scratch_dir(spark: SparkSession) -> Location:
    """Return this application's scratch directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted when the process exits.
    """
    sc = spark.sparkContext
    with _SCRATCH_DIR_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not configured_dir and not is_local_mode(sc):
                raise StopgridError(
                    f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or _create_temp_dir())
    return Location(spark, sc.getCheckpointDir())


def _create_temp_dir() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="stopgrid-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_scratch_dir(spark: SparkSession, prefix: str) -> Location:
    return get_scratch_dir(spark) / f"{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> Location:
    """Return ``output_dir`` if provided, otherwise a new scratch directory."""
    return (
        Location(spark, output_dir) if output_dir else new_scratch_dir(spark, "output")
    )


def materialize(rows: DataFrame, large_rows: bool = False) -> DataFrame:
    """Write a DataFrame to scratch storage for reuse, retaining column pruning and predicate pushdown.

    Set ``large_rows`` for megabyte-sized rows, so that readers and writers never buffer thousands at once.
    """
    table_dir = new_scratch_dir(rows.sparkSession, "table")
    _cleanup_dirs.get([]).append(table_dir)
    return table_dir.write_table(rows, _SMALL_ROW_GROUPS if large_rows else None)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


@contextmanager
def intermediates_removed() -> Iterator[None]:
    """On exit, delete the tables materialized in this context. Plans that read them must not be used afterward."""
    table_dirs: list[Location] = []
    token = _cleanup_dirs.set(table_dirs)
    try:
        yield
    finally:
        _cleanup_dirs.reset(token)
        for table_dir in table_dirs:
            file_system, path = table_dir.hadoop()
            file_system.delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of an iterative computation with a reliable checkpoint."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()
