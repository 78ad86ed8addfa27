"""The relational model, stored as Parquet tables that are each replaced atomically."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopgrid.concurrency import run_concurrently
from stopgrid.model import FeedModel
from stopgrid.operators import supply
from stopgrid.operators.keyed import detect_hot_keys, lookup_join, sized_lookup_join
from stopgrid.sources.storage import Location

TABLES = (
    "agency",
    "route",
    "stop",
    "service",
    "service_date",
    "shape",
    "trip",
    "stop_time",
    "transfer",
    "weather_observation",
)


class SupplyView(NamedTuple):
    """A supply view definition: ``figures`` computes its metrics and ``labels`` joins them to a dimension ``table``."""

    figures: Callable[[DataFrame, DataFrame], DataFrame]
    labels: Callable[[DataFrame, DataFrame], DataFrame]
    table: str


VIEWS = {
    "stop_day_supply": SupplyView(
        supply.stop_day_figures, supply.with_stop_names, "stop"
    ),
    "route_day_supply": SupplyView(
        supply.route_day_figures, supply.with_route_names, "route"
    ),
    "stop_period_supply": SupplyView(
        supply.stop_period_figures, supply.with_stop_names_and_statuses, "stop"
    ),
}

FOLDER = "warehouse"
ROWS = "rows"

# Metadata files. Per load: its hub stops. Per view: its schema and the version that holds each refreshed date.
_HUBS = "hubs.json"
_SCHEMA = "schema.json"
_REFRESHED = "refreshed_dates.json"


class Warehouse:
    """A single load of the model. ``warehouse["stop"]`` reads the current version of a table or view.

    Views are partitioned by month and stored without names, which are joined from the current stops or routes
    at read time. Stop times are sorted by stop within each partition, so single-stop lookups skip most of the data.
    """

    def __init__(self, load: Location) -> None:
        self.load = load
        self.spark = load.spark

    @classmethod
    def open(cls, output: Location) -> Warehouse:
        """Open the latest complete load under ``output``. Raises ``OutputNotPublishedError`` if there is none."""
        return cls((output / FOLDER).latest())

    def fill(self, model: FeedModel, names: Sequence[str]) -> dict[str, DataFrame]:
        """Write the named tables and views of a model and return the written DataFrames by name."""
        if "stop_time" in names:
            (self.load / _HUBS).write_json(model.hot_ids["stop_id"])

        def build_df(name: str) -> DataFrame:
            return (
                VIEWS[name].figures(model.calls, model.service_date)
                if name in VIEWS
                else getattr(model, name)
            )

        return dict(
            zip(
                names,
                run_concurrently(
                    self.spark,
                    [partial(self.store, name, build_df(name)) for name in names],
                ),
            )
        )

    def __contains__(self, name: str) -> bool:
        return bool(self.versions(name))

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self.view(name)
            if name in VIEWS
            else (self.folder(name).latest() / ROWS).read_table()
        )

    def folder(self, name: str) -> Location:
        return self.load / name

    def versions(self, name: str) -> list[Location]:
        return self.folder(name).versions()

    def as_loaded(self, name: str) -> DataFrame:
        """Read a table as originally loaded, before any updates."""
        return (self.folder(name).earliest() / ROWS).read_table()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table or write a view's initial metrics, and return the written DataFrame."""
        with self.folder(name).publish() as version:
            if name in VIEWS:
                return self._write_figures(version, df, {})
            return (version / ROWS).write_table(
                df.sortWithinPartitions("stop_id") if name == "stop_time" else df
            )

    def replace_dates(
        self, name: str, version: Location, dates: Collection[date], metrics: DataFrame
    ) -> DataFrame:
        """Write a view's metrics for ``dates`` to a new version. Data for other dates is not rewritten."""
        version_by_date = self._refreshed(name) | {
            str(day): version.name for day in dates
        }
        return self._write_figures(version, metrics, version_by_date)

    def view(self, name: str, dates: Collection[date] | None = None) -> DataFrame:
        """Read a view, optionally filtered to ``dates`` with partition pruning by month."""
        return self.labelled(name, self.figures(name, dates))

    def labelled(self, name: str, metrics: DataFrame) -> DataFrame:
        """Join labels to a view's metrics. Call this after aggregating or ranking to avoid joining the whole view."""
        return VIEWS[name].labels(metrics, self[VIEWS[name].table])

    def figures(self, name: str, dates: Collection[date] | None = None) -> DataFrame:
        """Read a view's metrics without labels. Needs at most two scans, regardless of the number of refreshes."""
        version_by_date = self._refreshed(name)
        df = self._read_figures([self.folder(name).earliest()])
        if dates is not None:
            version_by_date = {
                str(day): version_by_date[str(day)]
                for day in dates
                if str(day) in version_by_date
            }
            df = df.filter(
                F.col("month").isin([day.replace(day=1) for day in dates])
                & _service_date_filter(dates)
            )
        if version_by_date:
            updates = self._read_figures(
                [
                    self.folder(name) / version
                    for version in sorted(set(version_by_date.values()))
                ]
            )
            is_current = F.concat_ws(" ", "service_date", "version").isin(
                list(map(" ".join, version_by_date.items()))
            )
            df = df.filter(~_service_date_filter(version_by_date)).unionByName(
                updates.filter(is_current)
            )
        return df.drop("month", "version")

    @cached_property
    def calls(self) -> DataFrame:
        """``stop_time`` joined to trips, with hub stops marked, as input for the supply operators."""
        return self._calls(self["trip"])

    def calls_of(self, services: DataFrame) -> DataFrame:
        """Return ``calls`` for the given services, filtering trips before the join to stop times."""
        return self._calls(
            lookup_join(self["trip"], services, "service_id", "left_semi")
        )

    def _calls(self, trip: DataFrame) -> DataFrame:
        stop_time = self["stop_time"]
        hubs_path = self.load / _HUBS
        trips = trip.select("trip_id", *supply.TRIP_COLUMNS)
        hubs = (
            hubs_path.read_json()
            if hubs_path.exists()
            else detect_hot_keys(stop_time, "stop_id")["stop_id"]
        )
        return supply.mark_hubs(
            sized_lookup_join(stop_time, trips, "trip_id", stop_time), hubs
        )

    def register(self, names: Iterable[str] = (*TABLES, *VIEWS)) -> None:
        """Register the current versions of the named tables and views as temporary views for ``spark.sql``."""
        for name in names:
            self[name].createOrReplaceTempView(name)

    def _refreshed(self, name: str) -> dict[str, str]:
        return (self.folder(name).latest() / _REFRESHED).read_json()

    def _write_figures(
        self, version: Location, metrics: DataFrame, version_by_date: dict[str, str]
    ) -> DataFrame:
        df = metrics.withColumns(
            {"version": F.lit(version.name), "month": F.trunc("service_date", "month")}
        )
        df.sortWithinPartitions("month", "service_date").write.partitionBy(
            "month"
        ).parquet((version / ROWS).path)
        (version / _SCHEMA).write_json(df.schema.toNullable().toDDL())
        (version / _REFRESHED).write_json(version_by_date)
        return self._read_figures([version]).drop("month", "version")

    def _read_figures(self, versions: Sequence[Location]) -> DataFrame:
        """Read metrics in one scan. With multiple versions, partition discovery is disabled and ``month`` is null."""
        reader = self.spark.read.schema((versions[0] / _SCHEMA).read_json())
        paths = ((version / ROWS).path for version in versions)
        return reader.option("recursiveFileLookup", len(versions) > 1).parquet(*paths)


def _service_date_filter(dates: Iterable[date | str]) -> Column:
    return F.col("service_date").isin([date.fromisoformat(str(day)) for day in dates])
