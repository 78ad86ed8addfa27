from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from stopgrid.functions import text
from stopgrid.functions.measures import regression_scores
from stopgrid.functions.timetable import extract_network, period_of_seconds
from tests.support import make_df, collect_dict, settings

BLANKS = [None, "", " \t\r\n"]

# For each parser: valid inputs mapped to their parsed values, and invalid inputs that must parse to null.
CASES = {
    text.stripped: (
        {
            " a b\t": "a b",
            "\r\n0012": "0012",
            "\N{NO-BREAK SPACE}x": "\N{NO-BREAK SPACE}x",
        },
        [],
    ),
    text.integer: (
        {"01": 1, " -7\n": -7, "+3": 3, "999999999": 999999999},
        ["3.0", "1e2", "1000000000", "٣", "1 2", "-", "1\N{LINE SEPARATOR}", "\x0b1"],
    ),
    text.number: (
        {"47.2": 47.2, " -.5": -0.5, "5.": 5.0, "1E-2": 0.01, "1e999": math.inf},
        ["47,2", "nan", "Infinity", "0x10", "1d", ".", "1e"],
    ),
    text.latitude: ({"90": 90.0, "-90.0": -90.0}, ["90.01", "NaN", "6700000"]),
    text.seconds: (
        {"06:05:09": 21909, "25:10:00": 90600, " 0:0:1\r": 1, "9999:59:59": 35999999},
        [
            "06:60:00",
            "06:00:60",
            "06:00",
            "06:00:00:00",
            "-1:00:00",
            "10000:00:00",
            "06: 00:00",
            "6h30",
        ],
    ),
    text.leading_hour: (
        {"07:99": 7, " 125:00:00": 125, "8": 8, "-1:00:00": -1, "9:\nx": 9},
        ["7h30", ":30:00"],
    ),
    text.calendar_date: (
        {"20240229": date(2024, 2, 29), " 19000101\t": date(1900, 1, 1)},
        [
            "20250229",
            "20250231",
            "2025-05-12",
            "18991231",
            "20251301",
            "20250500",
            "2025051",
            "202505121",
        ],
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parser", CASES, ids=lambda parser: parser.__name__)
def test_parses_valid_input_and_returns_null_for_invalid_input(spark, parser, ansi):
    valid_cases, invalid_inputs = CASES[parser]
    expected = valid_cases | dict.fromkeys(invalid_inputs + BLANKS)
    df = make_df(spark, "value string", zip(expected))
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            collect_dict(
                df.selectExpr("value", f"{parser('value')} AS read"), "value", "read"
            )
            == expected
        )


def test_parse_valid_rows_drops_rows_with_missing_or_invalid_values(spark):
    df = make_df(
        spark,
        "id int, a string, b string",
        [(1, "1", "x"), (2, "one", "x"), (3, "3", " ")],
    )
    valid_df = text.parse_valid_rows(
        df, "id", a=text.integer("a"), b=text.stripped("b")
    )
    assert valid_df.collect() == [(1, 1, "x")]


def test_periods_start_on_the_hour_and_last_period_is_unbounded(spark):
    starts = {
        6: "morning_peak",
        9: "morning",
        12: "midday",
        14: "afternoon",
        17: "evening_peak",
        20: "night_service",
    }
    expected = {0: "night", 25 * 3600: "night_service", 120 * 3600: "night_service"}
    for (hour, period), previous_period in zip(
        starts.items(), ["night", *starts.values()]
    ):
        expected |= {hour * 3600 - 1: previous_period, hour * 3600: period}
    df = make_df(spark, "seconds int", zip(expected))
    assert (
        collect_dict(
            df.withColumn("period", period_of_seconds(F.col("seconds"))),
            "seconds",
            "period",
        )
        == expected
    )


def test_extract_network_returns_prefix_before_first_colon(spark):
    expected = {"BUS:1:a": "BUS", "plain": "plain", ":1": ""}
    stops_df = make_df(spark, "stop_id string", zip(expected))
    assert (
        collect_dict(
            stops_df.withColumn("network", extract_network("stop_id")),
            "stop_id",
            "network",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(1, 2.0), (3, 3.0), (5, 2.0)], (3, 4 / 3, math.sqrt(10 / 3), -0.25)),
        ([(1, 1.0), (1, 2.0)], (2, 0.5, math.sqrt(0.5), None)),
        ([], (0, None, None, None)),
    ],
    ids=["worse_than_the_mean", "constant_target", "no_rows"],
)
def test_regression_scores(spark, rows, expected):
    predictions_df = make_df(spark, "actual int, prediction double", rows)
    scores_df = predictions_df.agg(
        *regression_scores(F.col("actual"), F.col("prediction"))
    )
    assert tuple(scores_df.first()) == pytest.approx(expected)
