"""Distribute the library to executors for the few operators that run NumPy code inside tasks."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from stopgrid.sources.scratch import new_scratch_dir

_ship_lock = threading.Lock()
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it with ``addPyFile``, so executors do not need it installed."""
    package_dir = Path(__file__).resolve().parent
    with _ship_lock:
        # If the package is not a directory, it was imported from an archive that Spark already distributes.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        scratch_dir = new_scratch_dir(spark, "library")
        zip_path = scratch_dir / f"{scratch_dir.name}.zip"
        zip_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.path)
        _shipped_contexts.add(spark.sparkContext)
