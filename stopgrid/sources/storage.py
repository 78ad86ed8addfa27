"""Versioned output directories on any Hadoop-compatible file system.

Nothing is overwritten in place. A job writes a new numbered version of its directory and marks it as
published once it is complete; readers use the latest published version. A rerun therefore replaces
the previous output atomically, and a failed run leaves the previous output as the current version.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stopgrid.concurrency import run_concurrently
from stopgrid.errors import OutputNotPublishedError
from stopgrid.sources.schemas import text_schema

PUBLISHED_MARKER = "_PUBLISHED"
_INPUTS_FILE = "inputs.json"
_VERSION_GLOB = "v" + "[0-9]" * 8

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Location:
    """A file or directory accessed through the Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.path.rpartition("/")[0])

    def hadoop(self) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self.hadoop()
        return file_system.exists(path)

    def size(self) -> int:
        file_system, path = self.hadoop()
        return file_system.getContentSummary(path).getLength()

    def stamp(self) -> list[int]:
        """Return the total size and modification time, used for change detection."""
        file_system, path = self.hadoop()
        return [
            file_system.getContentSummary(path).getLength(),
            file_system.getFileStatus(path).getModificationTime(),
        ]

    def glob(self, pattern: str) -> list[Location]:
        file_system, path = (self / pattern).hadoop()
        paths = sorted(
            status.getPath().toString() for status in file_system.globStatus(path) or ()
        )
        return [Location(self.spark, matched_path) for matched_path in paths]

    def write_json(self, document: Any) -> None:
        """Write a small JSON document to a new file. Dates are serialized as ISO strings."""
        self.write_bytes(_to_json_bytes(document))

    def write_bytes(self, content: bytes) -> None:
        file_system, path = self.hadoop()
        stream = file_system.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_json(self) -> Any:
        return json.loads(self._read_bytes())

    def _read_bytes(self) -> bytes:
        file_system, path = self.hadoop()
        stream = file_system.open(path)
        try:
            return stream.readAllBytes()
        finally:
            stream.close()

    def write_csv(self, df: DataFrame, separator: str = ",") -> None:
        """Write CSV part files, each with a header. Sort order is preserved across parts in file name order."""
        df.write.options(**CSV_OPTIONS).csv(self.path, sep=separator)

    def read_csv(self, columns: Sequence[str], separator: str = ",") -> DataFrame:
        """Read the output of ``write_csv`` as string columns. Fields may contain line breaks."""
        reader = self.spark.read.schema(text_schema(columns)).options(**CSV_OPTIONS)
        return reader.csv(self.path, sep=separator, multiLine=True)

    def write_table(
        self, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Write a DataFrame to Parquet and read it back, truncating its lineage."""
        df.write.options(**options or {}).parquet(self.path)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def write_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables to this directory concurrently and return the written DataFrames by name."""
        writes = [partial((self / name).write_table, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def read_table(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def versions(self) -> list[Location]:
        """Return the published versions of this directory, oldest first."""
        return [
            marker.parent for marker in self.glob(f"{_VERSION_GLOB}/{PUBLISHED_MARKER}")
        ]

    def earliest(self) -> Location:
        return self._some_versions()[0]

    def latest(self) -> Location:
        return self._some_versions()[-1]

    def _some_versions(self) -> list[Location]:
        if versions := self.versions():
            return versions
        raise OutputNotPublishedError(f"nothing has been published in {self.path}")

    @contextmanager
    def publish(self, resume_if_same: Any = None) -> Iterator[Location]:
        """Yield a new version directory and publish it on success. Concurrent writers are not supported.

        ``resume_if_same`` describes the job's inputs. If the latest version was started with the same inputs
        and never published, it is reused so that the job can resume.
        """
        latest_number = max(
            (int(version_dir.name[1:]) for version_dir in self.glob(_VERSION_GLOB)),
            default=0,
        )
        version = self / f"v{latest_number:08d}"
        if not version._is_unfinished_work_on(resume_if_same):
            version = self / f"v{latest_number + 1:08d}"
            if resume_if_same is not None:
                (version / _INPUTS_FILE).write_json(resume_if_same)
        yield version
        (version / PUBLISHED_MARKER).write_json({})

    def _is_unfinished_work_on(self, inputs: Any) -> bool:
        if (
            inputs is None
            or (self / PUBLISHED_MARKER).exists()
            or not (self / _INPUTS_FILE).exists()
        ):
            return False
        return (self / _INPUTS_FILE)._read_bytes() == _to_json_bytes(inputs)


def _to_json_bytes(document: Any) -> bytes:
    return (
        json.dumps(document, indent=2, ensure_ascii=False, default=str) + "\n"
    ).encode()
