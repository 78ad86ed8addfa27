"""Analyse planned public-transport supply: run jobs and streams, compute tables, look things up."""

from __future__ import annotations

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stopgrid.errors import StopgridError
from stopgrid.jobs import (
    analysis,
    calendar_maintenance,
    cleaning,
    dashboard,
    diagnostic,
    editions,
    ingest,
    loading,
    model_selection,
    rebuild,
    staging,
    stop_maintenance,
    update,
    validation,
)
from stopgrid.jobs.study import valid_window_study_job
from stopgrid.model import FeedModel
from stopgrid.operators import catalogue as lookups
from stopgrid.plans import (
    catalogue,
    forecast,
    holdout,
    model,
    network,
    quality,
    study,
    supply,
)
from stopgrid.plans import editions as edition_plans
from stopgrid.session import build_session
from stopgrid.settings import Study
from stopgrid.sources import schemas
from stopgrid.sources.scratch import intermediates_removed
from stopgrid.sources.storage import Location
from stopgrid.streaming import daily_totals, deliveries, stop_edits, stop_times
from stopgrid.streaming.batches import read_parquet_stream
from stopgrid.study import StudyTables
from stopgrid.warehouse import Warehouse

JOBS = {
    "stage": staging.stage_feed_job,
    "diagnose": diagnostic.feed_diagnostic_job,
    "clean": cleaning.feed_cleaning_job,
    "quarantine": cleaning.stop_time_quarantine_job,
    "load": loading.warehouse_load_job,
    "validate": validation.warehouse_validation_job,
    "analyse": analysis.supply_analysis_job,
    "explore": analysis.exploratory_analysis_job,
    "random-forest": model_selection.random_forest_job,
    "boosted-trees": model_selection.boosted_trees_job,
    "select-model": model_selection.model_selection_job,
    "study": valid_window_study_job,
    "export": dashboard.dashboard_export_job,
    "rebuild": rebuild.full_rebuild_job,
    "count-departures": ingest.service_stop_departures_job,
    "read-stop-times": ingest.delivered_stop_times_job,
    "read-weather": ingest.weather_observations_job,
    "merge-calendars": calendar_maintenance.calendar_upsert_job,
    "refresh-supply": calendar_maintenance.supply_refresh_job,
    "edit-stops": stop_maintenance.stop_maintenance_job,
    "update": update.warehouse_update_job,
    "take-in": editions.edition_intake_job,
    "recalibrate": editions.forecast_recalibration_job,
}
PLAN_MODULES = (
    quality,
    model,
    supply,
    study,
    forecast,
    holdout,
    catalogue,
    network,
    edition_plans,
)

MAX_DISPLAY_ROWS = 100


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. A failure that the user can put right ends with a message and exit code 1."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stopgrid").setLevel(logging.INFO)
    try:
        with intermediates_removed():
            options.command(
                SparkSession.getActiveSession() or build_session(options.master),
                options,
            )
    except (StopgridError, ValueError) as failure:
        print(f"stopgrid: {failure}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    root = ArgumentParser(prog="stopgrid", description=__doc__)
    root.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = root.add_subparsers(required=True, metavar="COMMAND")

    def group(name: str, command: Callable[[SparkSession, Namespace], None]) -> Any:
        group_parser = commands.add_parser(name, help=_get_docstring_summary(command))
        group_parser.set_defaults(command=command)
        return group_parser.add_subparsers(required=True, metavar="NAME")

    jobs = group("run", _run_job)
    for name, job in JOBS.items():
        _add_action_parser(jobs, name, job, "source", "output")

    plans = group("query", _run_query)
    for module in PLAN_MODULES:
        for name, plan in inspect.getmembers(module, inspect.isfunction):
            if plan.__module__ == module.__name__ and not name.startswith("_"):
                query = _add_action_parser(
                    plans,
                    f"{module.__name__.rpartition('.')[2]}.{name}",
                    plan,
                    "source",
                )
                query.add_argument(
                    "--to",
                    metavar="FOLDER",
                    help="write all rows as Parquet into this new folder",
                )

    streams = group("stream", _run_stream)
    for name, stream in STREAMS.items():
        stream_parser = _add_action_parser(
            streams, name, stream, "inbox", "source", "output"
        )
        stream_parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, with a batch such as '1 minute'",
        )

    _add_lookup_parsers(group("lookup", _run_lookup))
    return root


def _run_job(spark: SparkSession, options: Namespace) -> None:
    """Run a batch job from a feed folder into an output folder."""
    options.action(
        spark, options.source, options.output, **_build_settings(options)
    ).show(MAX_DISPLAY_ROWS, truncate=False)


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Compute one table straight from a feed folder."""
    rows = options.action(spark, options.source, **_build_settings(options))
    if options.to:
        Location(spark, options.to).write_table(rows)
    else:
        rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Process the Parquet files that have arrived in an inbox, or keep doing so."""

    def inbox(schema: str) -> DataFrame:
        return read_parquet_stream(spark, options.inbox, schema)

    options.action(
        inbox, options.source, Location(spark, options.output), options.every
    ).awaitTermination()


def _run_lookup(spark: SparkSession, options: Namespace) -> None:
    """Print a page of the loaded model as JSON lines."""
    rows = options.action(Warehouse.open(Location(spark, options.output)), options)
    for row in rows.toLocalIterator():
        print(json.dumps(row.asDict(), ensure_ascii=False, default=str))


InboxReader = Callable[[str], DataFrame]


def _stream_deliveries(
    inbox: InboxReader, _source: str, output: Location, interval: str | None
) -> StreamingQuery:
    """Check and stage delivered feed files."""
    return deliveries.ingest_deliveries(
        inbox(schemas.RECEIVED_FILE_SCHEMA), output, interval
    )


def _stream_stop_times(
    inbox: InboxReader, source: str, output: Location, interval: str | None
) -> StreamingQuery:
    """Clean arriving stop times against the rest of the feed."""
    feed_model = FeedModel.open(output.spark, source)
    return stop_times.clean_stop_time_stream(
        inbox(schemas.STOP_TIMES.schema), feed_model, output, interval
    )


def _stream_calendar(
    inbox: InboxReader, source: str, output: Location, interval: str | None
) -> StreamingQuery:
    """Keep daily departure totals current as calendar lines arrive."""
    totals = StudyTables.open(output.spark, source).service_totals
    return daily_totals.track_daily_departures(
        inbox(schemas.CALENDAR_DATES.schema), totals, output, interval
    )


def _stream_stop_edits(
    inbox: InboxReader, source: str, output: Location, interval: str | None
) -> StreamingQuery:
    """Apply logged stop edits to the stored stop table."""
    warehouse, _ = loading.warehouse_for(
        output.spark, source, output.path, stop_maintenance.NEEDED_TABLES
    )
    return stop_edits.merge_stop_edits(
        inbox(schemas.STOP_REQUEST_SCHEMA), warehouse, interval
    )


STREAMS = {
    "deliveries": _stream_deliveries,
    "stop-times": _stream_stop_times,
    "calendar": _stream_calendar,
    "stop-edits": _stream_stop_edits,
}


def _add_lookup_parsers(group: Any) -> None:
    def page(options: Namespace) -> lookups.Page:
        return lookups.Page(options.limit, options.offset)

    def agencies(warehouse: Warehouse, _options: Namespace) -> DataFrame:
        """List the operators."""
        return lookups.list_agencies(warehouse["agency"])

    def routes(warehouse: Warehouse, options: Namespace) -> DataFrame:
        """List a page of routes."""
        return lookups.list_routes(warehouse["route"], page(options))

    def stop(warehouse: Warehouse, options: Namespace) -> DataFrame:
        """Show one stop."""
        return lookups.get_stop(warehouse["stop"], options.stop_id)

    def stops(warehouse: Warehouse, options: Namespace) -> DataFrame:
        """Search stops by name fragment and coordinate status."""
        return lookups.search_stops(
            warehouse["stop"], options.name, options.status, page(options)
        )

    def departures(warehouse: Warehouse, options: Namespace) -> DataFrame:
        """List daily stop supply for a date (YYYYMMDD), a stop, or both."""
        tables = warehouse.calls, warehouse["service_date"], warehouse["stop"]
        return lookups.stop_days(*tables, options.date, options.stop_id, page(options))

    _add_action_parser(group, "agencies", agencies, "output")
    _add_action_parser(group, "stop", stop, "output", "stop_id")
    for action, *filters in (
        (routes,),
        (stops, "--name", "--status"),
        (departures, "--date", "--stop-id"),
    ):
        paged = _add_action_parser(group, action.__name__, action, "output", *filters)
        paged.add_argument("--limit", type=int, default=lookups.FIRST_PAGE.limit)
        paged.add_argument("--offset", type=int, default=lookups.FIRST_PAGE.offset)


def _add_action_parser(
    group: Any, name: str, action: Callable[..., Any], *arguments: str
) -> ArgumentParser:
    action_parser = group.add_parser(
        name, help=_get_docstring_summary(action), description=inspect.getdoc(action)
    )
    action_parser.set_defaults(action=action, study=None, later=None)
    for argument in arguments:
        action_parser.add_argument(argument)
    if "study" in inspect.signature(action).parameters:
        action_parser.add_argument(
            "--study",
            type=Path,
            metavar="FILE",
            help="JSON with region, dates and calendar",
        )
    if "later" in inspect.signature(action).parameters:
        action_parser.add_argument(
            "--later",
            metavar="FEED",
            help="the new edition, unless the source holds both",
        )
    return action_parser


def _get_docstring_summary(function: Callable[..., Any]) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _build_settings(options: Namespace) -> dict[str, Any]:
    study_settings = options.study and Study.from_mapping(
        json.loads(options.study.read_text("utf-8"))
    )
    return {
        name: value
        for name, value in (("study", study_settings), ("later", options.later))
        if value
    }
