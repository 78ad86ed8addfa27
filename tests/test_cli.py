"""End-to-end CLI tests, from a directory of GTFS text files to query results."""

from __future__ import annotations

import json
from datetime import date

import pytest

from stopgrid import cli
from stopgrid.jobs import staging
from stopgrid.sources.schemas import CALENDAR_DATES
from stopgrid.sources.storage import Location
from stopgrid.streaming.daily_totals import read_latest_totals
from tests.support import make_raw_lines_df, collect_sorted

TEXT_FEED = {
    "agency": "agency_id,agency_name,agency_timezone\nop,Navettes,Europe/Paris",
    "feed_info": "feed_publisher_name\nNavettes",
    "routes": "route_id,agency_id,route_long_name,route_type\n01,op,Gare - École,3",
    "stops": 'stop_id,stop_name,stop_lat,stop_lon\nN:1,"Gare, nord",47.2,-1.5\nN:2,École,47.3,-1.5',
    "calendar_dates": "service_id,date,exception_type\nweek,20250513,1\nweek,20250901,1",
    "trips": "route_id,service_id,trip_id\n01,week,t",
    "stop_times": "trip_id,arrival_time,departure_time,stop_id,stop_sequence\nt,7:00:00,7:01:00,N:1,1",
    "shapes": "shape_id,shape_pt_lat,shape_pt_lon,shape_pt_sequence",
    "transfers": "from_stop_id,to_stop_id,transfer_type",
}


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    feed_dir = tmp_path_factory.mktemp("text_feed")
    for name, content in TEXT_FEED.items():
        (feed_dir / f"{name}.txt").write_text(content, "utf-8-sig")
    return str(feed_dir)


@pytest.fixture(scope="module")
def loaded(spark, source, tmp_path_factory) -> str:
    output = Location(spark, str(tmp_path_factory.mktemp("loaded")))
    assert cli.main(["run", "stage", source, output.path]) == 0
    assert (
        cli.main(["run", "load", (output / staging.FOLDER).latest().path, output.path])
        == 0
    )
    return output.path


@pytest.mark.parametrize(
    ("name", "arguments", "expected"),
    [
        ("agencies", [], {"agency_name": "Navettes"}),
        ("routes", ["--limit", "1"], {"route_id": "01"}),
        ("stop", ["N:2"], {"stop_name": "École"}),
        ("stops", ["--name", "GARE"], {"stop_name": "Gare, nord"}),
        (
            "departures",
            ["--date", "20250513"],
            {"service_date": "2025-05-13", "first_departure_seconds": 25260},
        ),
    ],
)
def test_lookup_returns_records_from_loaded_model(
    loaded, capsys, name, arguments, expected
):
    assert cli.main(["lookup", name, loaded, *arguments]) == 0
    assert json.loads(capsys.readouterr().out).items() >= expected.items()


def test_query_applies_study_settings_and_writes_output(
    spark, source, tmp_path, output
):
    (tmp_path / "study.json").write_text('{"window": ["2025-05-01", "2025-09-30"]}')
    options = ["--study", str(tmp_path / "study.json"), "--to", output.path]
    assert cli.main(["query", "study.daily_departures", source, *options]) == 0
    assert collect_sorted(output.read_table()) == [
        (date(2025, 5, 13), 1, True),
        (date(2025, 9, 1), 1, True),
    ]


def test_stream_processes_available_input_files(spark, source, tmp_path, output):
    input_dir = str(tmp_path / "inbox")
    make_raw_lines_df(
        spark,
        CALENDAR_DATES,
        "service_id date exception_type",
        [("week", "20251001", "1")],
    ).write.parquet(input_dir)
    assert cli.main(["stream", "calendar", input_dir, source, output.path]) == 0
    assert collect_sorted(read_latest_totals(output)) == [(date(2025, 10, 1), 1, 1)]


def test_user_error_exits_nonzero_with_message(output, capsys):
    assert cli.main(["lookup", "agencies", output.path]) == 1
    assert "nothing has been published" in capsys.readouterr().err
