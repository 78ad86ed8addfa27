"""Ingest a new edition of a feed and recalibrate the supply forecast on it.

``later`` is the new edition's folder. If omitted, both editions are read from ``source``, where the new
edition's tables have the ``next_`` prefix.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopgrid.concurrency import run_concurrently
from stopgrid.forecasting import calendar_baselines, comparison, profiles
from stopgrid.jobs import cleaning
from stopgrid.jobs.reports import REPORT_FILE, SUMMARY, collect_records
from stopgrid.jobs.study import STOP_SERVICE_LEVELS
from stopgrid.model import FeedModel
from stopgrid.operators.grid import GRID_KEY
from stopgrid.operators.keyed import union_all
from stopgrid.operators.profiling import blank_counts
from stopgrid.operators.reshape import aggregate_metrics, aggregate_section_metrics
from stopgrid.operators.service_levels import SERVICE_CLASSES
from stopgrid.settings import DEFAULT_STUDY, Study
from stopgrid.sources.feed import Feed
from stopgrid.sources.schemas import FeedFile
from stopgrid.sources.scratch import materialize_all, resolve_output_dir
from stopgrid.study import STUDY_COLUMNS, StudyTables

INTAKE_FOLDER = "edition_intake"
RECALIBRATION_FOLDER = "recalibration"
MODEL_FOLDER = "forecast_model"
PROFILES = "profiles"
BRIDGE_DAY_RATIOS = "bridge_day_ratios"
FORECAST = "forecast"


def edition_intake_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    later: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Profile, clean and analyse a new edition, and compare it with the previous one. Their schemas may differ.

    Publishes the new edition's cleaned stops and stop times, quarantine table and service levels, and a JSON
    report listing the added and removed columns. Returns the counts of both editions side by side.
    """
    feeds = [
        feed.require(*cleaning.FILES) for feed in Feed.editions(spark, source, later)
    ]
    editions = [
        (FeedModel(feed, shared=True), StudyTables(feed, study, shared=True))
        for feed in feeds
    ]
    old_counts_df, new_counts_df = run_concurrently(
        spark, [partial(_edition_counts, *edition) for edition in editions]
    )
    summary_df = old_counts_df.toDF("section", "metric", "first_value").join(
        new_counts_df.toDF("section", "metric", "next_value"),
        ["section", "metric"],
        "full",
    )
    model, tables = editions[1]
    with (resolve_output_dir(spark, output) / INTAKE_FOLDER).publish() as version_dir:
        output_tables = {
            **cleaning.cleaned_tables(model),
            STOP_SERVICE_LEVELS: tables.levels,
            SUMMARY: summary_df,
        }
        written_tables = version_dir.write_tables(output_tables)
        counts = collect_records(written_tables[SUMMARY].orderBy("section", "metric"))
        added, removed = (
            [row["metric"] for row in counts if row[column] is None]
            for column in summary_df.columns[2:]
        )
        (version_dir / REPORT_FILE).write_json(
            {"added_columns": added, "removed_columns": removed, "counts": counts}
        )
    return written_tables[SUMMARY]


def forecast_recalibration_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    later: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Refit the selected forecast model on a new edition, and measure the old forecast's staleness per network.

    Each edition's profiles and bridge day ratios are saved as a version of ``forecast_model``. Publishes the new
    forecast and a JSON report, and returns both forecasts' errors against the new edition's timetable.
    """
    output_dir = resolve_output_dir(spark, output)
    feeds = [
        feed.require(*STUDY_COLUMNS)
        for feed in Feed.editions(spark, source, later, STUDY_COLUMNS)
    ]
    editions = [StudyTables(feed, study, shared=True) for feed in feeds]
    versions = []
    for series_df in run_concurrently(
        spark, [partial(getattr, tables, "series") for tables in editions]
    ):
        model_tables = {
            PROFILES: profiles.weekly_profiles(series_df, study, study.recent),
            BRIDGE_DAY_RATIOS: calendar_baselines.bridge_day_ratios(series_df, study),
        }
        with (output_dir / MODEL_FOLDER).publish() as version_dir:
            version_dir.write_tables(model_tables)
        versions.append(version_dir.name)

    prediction = F.col(calendar_baselines.RECENT_WITH_BRIDGES).alias("prediction")
    old_df, new_df = (
        tables.baselines.select(*GRID_KEY, "departures", prediction)
        for tables in editions
    )
    with (output_dir / RECALIBRATION_FOLDER).publish() as version_dir:
        summary_df = (version_dir / SUMMARY).write_table(
            comparison.compute_staleness(
                old_df, (version_dir / FORECAST).write_table(new_df)
            )
        )
        networks = collect_records(summary_df.orderBy("network"))
        (version_dir / REPORT_FILE).write_json(
            {"old_model": versions[0], "new_model": versions[1], "networks": networks}
        )
    return summary_df


def _edition_counts(model: FeedModel, tables: StudyTables) -> DataFrame:
    class_counts = {
        f"class_{class_id}": F.count_if(F.col("service_class") == class_id)
        for class_id in SERVICE_CLASSES
    }
    level_counts_df = aggregate_section_metrics(
        "service_levels",
        tables.levels,
        {**class_counts, "no_morning_peak": F.count_if("no_morning_peak")},
    )
    file_counts_df = union_all(_file_counts(model.feed, file) for file in STUDY_COLUMNS)
    return union_all(
        materialize_all(file_counts_df, cleaning.quality_counts(model), level_counts_df)
    )


def _file_counts(feed: Feed, file: FeedFile) -> DataFrame:
    """Count the file's rows, and the blank values in each column present in its header."""
    raw_df, header = feed.as_published(file)
    blank_metrics = {
        f"{file.name}.{name}": count
        for name, count in blank_counts(raw_df, header).items()
    }
    counts_df = aggregate_metrics(raw_df, {file.name: F.count("*"), **blank_metrics})
    return counts_df.select(
        F.when(F.col("metric") == file.name, "rows")
        .otherwise("blanks")
        .alias("section"),
        "*",
    )
