"""The input of every job: a folder that holds a GTFS feed as Parquet tables or as text files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopgrid.concurrency import run_concurrently
from stopgrid.errors import FeedError
from stopgrid.sources.feed_text import FeedText
from stopgrid.sources.schemas import (
    FEED_FILES,
    RECEIVED_FILE_SCHEMA,
    STOP_REQUEST_SCHEMA,
    FeedFile,
    text_schema,
)
from stopgrid.sources.storage import Location

# A folder may hold a later edition of some of its tables under this prefix, as in ``next_stops.parquet``.
NEXT_EDITION = "next"


class FeedTable:
    """Reader for a feed file stored as Parquet, with the same interface as ``FeedText``."""

    def __init__(self, location: Location) -> None:
        self._location = location

    @property
    def headers(self) -> list[tuple[str, ...]]:
        stored_columns = self._location.read_table().columns
        if "line_no" not in stored_columns:
            raise FeedError(f"{self._location.name}: missing column line_no")
        return [tuple(name for name in stored_columns if name != "line_no")]

    def read(self, columns: Mapping[str, str]) -> DataFrame:
        reader = self._location.spark.read.schema(
            f"line_no bigint, {text_schema(list(columns))}"
        )
        return reader.parquet(self._location.path).toDF("line_no", *columns.values())


class Feed:
    """Raw DataFrames keyed by feed file: ``feed[STOPS]`` reads ``gtfs_stops.parquet``, falling back to ``stops.txt``.

    In both formats, rows have a unique ``line_no`` that defines their order, and the declared columns as strings.
    Missing columns are null and unknown columns are ignored. The tables of an ``edition`` override the default
    files, and ``only`` selects a subset of columns per file.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        edition: str | None = None,
        only: Mapping[FeedFile, Sequence[str]] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Location(spark, folder)
        self._edition = edition
        self._only = only or {}
        self._sources: dict[FeedFile, FeedTable | FeedText] = {}
        self._opened: dict[FeedFile, DataFrame] = {}

    @classmethod
    def editions(
        cls,
        spark: SparkSession,
        first: str,
        later: str | None,
        only: Mapping[FeedFile, Sequence[str]] | None = None,
    ) -> tuple[Feed, Feed]:
        """Return two editions of a feed: one per folder, or the base and next editions from a single folder."""
        return cls(spark, first, None, only), cls(
            spark, later or first, None if later else NEXT_EDITION, only
        )

    def __getitem__(self, file: FeedFile) -> DataFrame:
        if file not in self._opened:
            # A text file's header is cheap to validate, whereas reading a Parquet schema would trigger a Spark job.
            if isinstance(self._source(file), FeedText):
                self._check(file, strict=False)
            self._opened[file] = self._source(file).read(
                {name: name for name in self._only.get(file, file.columns)}
            )
        return self._opened[file]

    def as_published(self, file: FeedFile) -> tuple[DataFrame, list[str]]:
        """Return the rows with only the source columns, plus their original names. Unknown columns get safe aliases."""
        header = list(
            dict.fromkeys(
                name for names in self._source(file).headers for name in names
            )
        )
        aliases = {
            name: name if name in file.columns else f"unknown_{index}"
            for index, name in enumerate(header)
        }
        return self._source(file).read(aliases), header

    def require(self, *files: FeedFile, strict: bool = False) -> Feed:
        """Validate each file against its schema, raising ``FeedError`` before any output is written.

        Unknown columns are rejected only in ``strict`` mode, for jobs that store the feed and would silently drop them.
        """
        run_concurrently(
            self.spark, [partial(self._require, file, strict) for file in files]
        )
        return self

    def timetable_fingerprint(self) -> dict[str, list[int]]:
        """Return a fingerprint that changes when a timetable file is replaced. Empty if the folder has none."""
        return {path.name: path.stamp() for path in map(self._find, FEED_FILES) if path}

    def fingerprint(self) -> dict[str, list[int]]:
        """Return a fingerprint that changes when a timetable or weather input is replaced."""
        return self.timetable_fingerprint() | {
            path.name: path.stamp() for path in self.folder.glob("weather*")
        }

    @property
    def deliveries(self) -> DataFrame:
        """Files that operators sent after publication, one row per file."""
        return self._received_files("feed_files.parquet", "deliveries")

    @property
    def weather_files(self) -> DataFrame:
        """Temperature downloads, one row per file."""
        return self._received_files("weather_files.parquet", "weather")

    @property
    def stop_requests(self) -> DataFrame:
        """The log of requests to read or edit stops."""
        log_path = self.folder / "stop_requests.parquet"
        if not log_path.exists():
            raise FeedError(f"{self.folder.path} has no {log_path.name}")
        return self.spark.read.schema(STOP_REQUEST_SCHEMA).parquet(log_path.path)

    def _find(self, file: FeedFile) -> Location | None:
        overrides = [f"{self._edition}_{file.name}.parquet"] if self._edition else []
        candidates = (
            self.folder / name
            for name in (*overrides, f"{file.table_name}.parquet", file.file_name)
        )
        return next((path for path in candidates if path.exists()), None)

    def _source(self, file: FeedFile) -> FeedTable | FeedText:
        if file not in self._sources:
            path = self._find(file)
            if path is None:
                raise FeedError(
                    f"{self.folder.path} has neither {file.table_name}.parquet nor {file.file_name}"
                )
            self._sources[file] = (
                FeedText(path) if path.name == file.file_name else FeedTable(path)
            )
        return self._sources[file]

    def _check(self, file: FeedFile, strict: bool) -> None:
        for header in self._source(file).headers:
            file.check_header(header, strict)

    def _require(self, file: FeedFile, strict: bool) -> DataFrame:
        self._check(file, strict)
        return self[file]

    def _received_files(self, table_name: str, folder_name: str) -> DataFrame:
        """Load one row per file from a Parquet table, or recursively from a folder. Empty if neither exists."""
        table_path = self.folder / table_name
        folder = self.folder / folder_name
        if table_path.exists():
            files_df = self.spark.read.schema(RECEIVED_FILE_SCHEMA).parquet(
                table_path.path
            )
            # Text compresses well, so a table too small to be split can still be expensive to parse.
            parallelism = self.spark.sparkContext.defaultParallelism
            return (
                files_df.repartition(parallelism, "file_id")
                if len(files_df.inputFiles()) < parallelism
                else files_df
            )
        if not folder.exists():
            return self.spark.createDataFrame([], RECEIVED_FILE_SCHEMA)
        relative_path = F.substring_index("path", f"/{folder_name}/", -1)
        return self.spark.read.load(
            folder.path, "binaryFile", recursiveFileLookup=True
        ).select(
            F.xxhash64(relative_path).alias("file_id"),
            relative_path.alias("file_name"),
            F.col("modificationTime").alias("received_at"),
            F.col("content").cast("string"),
        )
