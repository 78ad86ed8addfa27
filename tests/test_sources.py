"""Tests for readers and writers. All malformed files used here are synthetic."""

from __future__ import annotations

import csv
import io
import random
from types import SimpleNamespace

import pytest

from stopgrid.errors import FeedError, OutputNotPublishedError, StopgridError
from stopgrid.functions.text import BYTE_ORDER_MARK
from stopgrid.sources import scratch, weather
from stopgrid.sources.feed import Feed
from stopgrid.sources.schemas import CALENDAR_DATES, STOPS
from tests.support import collect_dict, make_received_files_df, settings, collect_sorted

EDGE_CASE_FIELDS = [
    "",
    " ",
    "0012",
    "a,b",
    'say "hi"',
    '"',
    "two\nlines",
    "two\r\nlines",
    "é;😀",
    "back\\",
    "#1",
    " x ",
]
HEADER = "service_id,date,exception_type"


def generate_edge_case_records(
    count: int, fields: list[str] = EDGE_CASE_FIELDS
) -> list[list[str]]:
    rng = random.Random(7)
    return [rng.choices(fields, k=3) for _ in range(count)]


def make_calendar_csv(
    records: list[list[str]], order: slice = slice(None), **dialect
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(
        record[order] for record in [CALENDAR_DATES.columns, *records]
    )
    return buffer.getvalue()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_csv_preserves_values_across_part_files_with_different_headers(
    spark, tmp_path, line_end
):
    records = generate_edge_case_records(200)
    parts_dir = tmp_path / "a feed" / "calendar_dates.txt"
    parts_dir.mkdir(parents=True)
    (parts_dir / "1.csv").write_bytes(
        make_calendar_csv(records[:50], lineterminator=line_end).encode("utf-8-sig")
    )
    second_part = make_calendar_csv(
        records[50:],
        slice(None, None, -1),
        lineterminator=line_end,
        quoting=csv.QUOTE_ALL,
    )
    (parts_dir / "2.csv").write_bytes((second_part + line_end).encode("utf-8-sig"))
    expected = [
        (line_no, *(field or None for field in record))
        for line_no, record in enumerate(records, start=1)
    ]
    assert (
        collect_sorted(Feed(spark, str(parts_dir.parent))[CALENDAR_DATES]) == expected
    )


def test_csv_preserves_record_order_across_input_splits(spark, tmp_path):
    records = generate_edge_case_records(
        3000, [field for field in EDGE_CASE_FIELDS if "\n" not in field]
    )
    (tmp_path / "calendar_dates.txt").write_bytes(
        make_calendar_csv(records).encode("utf-8-sig")
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        rows = collect_sorted(Feed(spark, str(tmp_path))[CALENDAR_DATES])
    assert rows == [
        (line_no, *(field or None for field in record))
        for line_no, record in enumerate(records, start=1)
    ]


def test_allows_missing_optional_columns(spark, tmp_path):
    (tmp_path / "stops.txt").write_text(
        "stop_lon, stop_lat,stop_name,stop_id\n-1,47,Gare,007\n"
    )
    assert collect_sorted(
        Feed(spark, str(tmp_path))[STOPS], "stop_id", "stop_lat", "zone_id"
    ) == [("007", "47", None)]


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (None, "neither"),
        ("", "no header"),
        ("service_id,date\n", "missing column exception_type"),
        (f"{HEADER},colour\n", "unknown column colour"),
        (f"{HEADER},date\n", "repeated column date"),
    ],
)
def test_rejects_missing_file_or_schema_mismatch(spark, tmp_path, content, message):
    if content is not None:
        (tmp_path / "calendar_dates.txt").write_text(content)
    with pytest.raises(FeedError, match=message):
        Feed(spark, str(tmp_path)).require(CALENDAR_DATES, strict=True)


@pytest.mark.parametrize(
    ("fourth", "later", "message"),
    [
        ('s,"Gare,1', "s,d,1", "record 4: a quoted cell is not closed"),
        ('s,"Gare,1', 's,"d",1', "record 4: a quoted cell is not closed"),
        ('s,"Gare" nord,1', "s,d,1", "record 4: a quoted cell is not closed"),
        ("s,Gare,nord,1", "s,d,1", "record 4: 4 cells under a header of 3"),
        ("s,Gare", "s,d,1", "record 4: 2 cells under a header of 3"),
        ('s,"two\nlines",1', "s,d", "record 5: 2 cells under a header of 3"),
    ],
)
def test_malformed_record_error_reports_file_and_record_number(
    spark, tmp_path, fourth, later, message
):
    lines = [HEADER, "s,d,1", "", "s,d,1", "s,d,1", fourth, *[later] * 99]
    (tmp_path / "calendar_dates.txt").write_text("\n".join(lines))
    with pytest.raises(FeedError, match=f"calendar_dates.txt, {message}"):
        Feed(spark, str(tmp_path)).require(CALENDAR_DATES)


def test_quote_in_unquoted_field_is_literal_and_file_stays_splittable(spark, tmp_path):
    lines = [HEADER, *(f'{i},Quai 5" nord,1' for i in range(999))]
    (tmp_path / "calendar_dates.txt").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        df = Feed(spark, str(tmp_path))[CALENDAR_DATES]
    assert len(df.inputFiles()) >= 5
    assert collect_sorted(df) == [
        (i + 1, str(i), 'Quai 5" nord', "1") for i in range(999)
    ]


def test_reads_multiline_fields_across_input_splits(
    spark, tmp_path, small_keys_are_hot
):
    records = generate_edge_case_records(
        400, [*EDGE_CASE_FIELDS, '\n",\n\n"', ",\n" * 900]
    )
    (tmp_path / "calendar_dates.txt").write_bytes(make_calendar_csv(records).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        rows = collect_sorted(Feed(spark, str(tmp_path))[CALENDAR_DATES])
    assert rows == [
        (line_no, *(field or None for field in record))
        for line_no, record in enumerate(records, start=1)
    ]


def make_weather_file(
    *observations: str, place: str = "47.5,-0.5,GMT"
) -> tuple[str, str]:
    lines = [
        "latitude,longitude,timezone",
        place,
        "",
        f"time,wind,{weather.TEMPERATURE_COLUMN}",
        *observations,
    ]
    return "download.csv", BYTE_ORDER_MARK + "\r\n".join(lines)


def test_keeps_latest_valid_temperature_and_reports_rejected_lines(spark):
    files_df = make_received_files_df(
        spark,
        make_weather_file("2025-05-01T00:00,3,1.0", "2025-05-01T01:00,3,2.0"),
        make_weather_file(
            "2025-05-01T00:00,3,7",
            "2025-05-01T00:00,3,8",
            "2025-05-01T01:00,3,NaN",
            place="47.50,-.5,UTC",
        ),
        make_weather_file("2025-05-01T24:00,3,9", "2025-02-30T00:00,3,9", " ,3,9"),
        make_weather_file("2025-05-01T00:00,3,9", place="47.5,-0.5,"),
        ("error.csv", '{"error": true}'),
        ("lost.csv", None),
    )
    validated_df = weather.screen_lines(files_df)
    assert collect_sorted(weather.get_latest_observations(validated_df)) == [
        (47.5, -0.5, "2025-05-01T00:00", 8.0, "UTC", 2),
        (47.5, -0.5, "2025-05-01T01:00", 2.0, "GMT", 1),
    ]
    assert collect_sorted(
        weather.rejected_lines(validated_df), "file_id", "reject_reason"
    ) == [
        (2, "invalid_temperature"),
        (3, "invalid_time"),
        (3, "invalid_time"),
        (4, "no_location"),
        (5, "no_observations"),
        (6, "no_observations"),
    ]
    assert collect_dict(
        weather.profile_files(files_df), "file_id", "observation_count"
    ) == {1: 2, 2: 3, 3: 2, 4: 1, 5: 0, 6: 0}


def test_weather_files_are_optional_and_load_from_directory(spark, tmp_path):
    feed = Feed(spark, str(tmp_path))
    assert feed.weather_files.isEmpty()
    name, content = make_weather_file("2025-05-01T00:00,3,1.5")
    (tmp_path / "weather").mkdir()
    (tmp_path / "weather" / name).write_bytes(content.encode())
    assert collect_sorted(feed.weather_files, "file_name", "content") == [
        (name, content)
    ]


def test_failed_run_preserves_latest_published_version(output):
    with pytest.raises(OutputNotPublishedError):
        output.latest()
    with output.publish() as version:
        (version / "report.json").write_json("first")
    with pytest.raises(InterruptedError), output.publish() as version:
        (version / "report.json").write_json("half done")
        raise InterruptedError
    assert (output.latest() / "report.json").read_json() == "first"
    with output.publish() as version:
        (version / "report.json").write_json("second")
    assert [
        (version_dir / "report.json").read_json() for version_dir in output.versions()
    ] == ["first", "second"]


def test_interrupted_run_resumes_only_with_same_inputs(output):
    versions = []
    for inputs in ("monday", "monday", "tuesday"):
        with pytest.raises(InterruptedError), output.publish(
            resume_if_same=inputs
        ) as version:
            versions.append(version)
            raise InterruptedError
    assert versions[0] == versions[1] != versions[2]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StopgridError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_intermediate_tables_are_removed_from_scratch_dir_on_context_exit(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.intermediates_removed():
        (path,) = scratch.materialize(spark.range(3).coalesce(1)).inputFiles()
        table_dir = scratch.get_scratch_dir(spark) / path.split("/")[-2]
        assert table_dir.exists()
    assert not table_dir.exists()
    assert outer_df.count() == 3
