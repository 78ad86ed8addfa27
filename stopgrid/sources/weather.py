"""Parse temperature downloads: unquoted CSV with a location section followed by hourly observations."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopgrid.functions import text

TIME_COLUMN = "time"
TEMPERATURE_COLUMN = "temperature_2m (°C)"

_LOCAL_TIME_PATTERN = text.YEAR + r"-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_FIRST_FIELD_SQL = text.stripped("substring_index(line, ',', 1)")


def profile_files(files: DataFrame) -> DataFrame:
    """Return each file's location and observation line count, including malformed files and invalid lines."""
    observation_times_sql = (
        "array_compact(slice(first_cells, header_no + 1, size(first_cells)))"
    )
    return _parse_file_sections(files).selectExpr(
        "file_id",
        "latitude",
        "longitude",
        "timezone",
        "header_no > 0 AS has_observation_header",
        f"bigint(if(header_no > 0, size({observation_times_sql}), 0)) AS observation_count",
    )


def screen_lines(files: DataFrame) -> DataFrame:
    """Return each observation line with its file's location and a ``reject_reason`` (null if valid).

    A file with no observation lines produces one rejected row with a null ``line``.
    """
    header_sql = _split_fields_sql("get(lines, header_no - 1)")
    numbered_lines_sql = "transform(lines, (line, i) -> struct(i + 1 AS line_no, line, first_cells[i] AS observed_at))"
    observations_sql = f"filter({numbered_lines_sql}, it -> header_no > 0 AND it.line_no > header_no AND it.observed_at IS NOT NULL)"
    finite_temperature_sql = text.null_outside_range(
        text.number("temperature_c"), -sys.float_info.max, sys.float_info.max
    )
    return (
        _parse_file_sections(files)
        .selectExpr(
            "*",
            f"int(array_position({header_sql}, '{TEMPERATURE_COLUMN}')) - 1 AS temperature_place",
        )
        .selectExpr("*", f"inline_outer({observations_sql})")
        .withColumn(
            "temperature_c",
            F.expr(text.stripped("get(split(line, ','), temperature_place)")),
        )
        .withColumn("temperature_c", F.expr(finite_temperature_sql))
        .withColumn("reject_reason", _reject_reason())
        .drop("lines", "first_cells", "header_no", "temperature_place")
    )


def get_latest_observations(validated: DataFrame) -> DataFrame:
    """Deduplicate observations by location and hour, keeping the last valid line of the latest download."""
    latest = F.max_by(
        F.struct("temperature_c", "timezone", "file_id"),
        F.struct("received_at", "file_id", "line_no"),
    )
    keys = ("latitude", "longitude", "observed_at")
    return (
        validated.filter("reject_reason IS NULL")
        .groupBy(*keys)
        .agg(latest.alias("winner"))
        .select(*keys, "winner.*")
    )


def rejected_lines(validated: DataFrame) -> DataFrame:
    return validated.filter("reject_reason IS NOT NULL").select(
        "file_id", "line_no", "line", "reject_reason"
    )


def _split_fields_sql(line_sql: str) -> str:
    return f"transform(split({line_sql}, ','), cell -> {text.stripped('cell')})"


def _parse_file_sections(files: DataFrame) -> DataFrame:
    """Extract each file's lines, location and observation header line number (0 if there is no header)."""
    location_exprs = [
        f"get(location, int(array_position(location_names, '{name}')) - 1) AS {name}"
        for name in ("latitude", "longitude", "timezone")
    ]
    return (
        files.selectExpr(
            "*", rf"split({text.strip_byte_order_mark('content')}, '\n') AS lines"
        )
        .selectExpr(
            "*",
            f"{_split_fields_sql('get(lines, 0)')} AS location_names",
            f"{_split_fields_sql('get(lines, 1)')} AS location",
            f"transform(lines, line -> {_FIRST_FIELD_SQL}) AS first_cells",
        )
        .selectExpr("*", *location_exprs)
        .selectExpr(
            "file_id",
            "received_at",
            f"{text.latitude('latitude')} AS latitude",
            f"{text.longitude('longitude')} AS longitude",
            "timezone",
            "lines",
            "first_cells",
            f"int(coalesce(array_position(first_cells, '{TIME_COLUMN}'), 0)) AS header_no",
        )
    )


def _reject_reason() -> Column:
    is_valid_time_sql = f"{text.matches('observed_at', _LOCAL_TIME_PATTERN)} AND try_cast(left(observed_at, 10) AS date) IS NOT NULL"
    return (
        F.when(F.col("line").isNull(), "no_observations")
        .when(
            F.expr("latitude IS NULL OR longitude IS NULL OR timezone IS NULL"),
            "no_location",
        )
        .when(~F.expr(is_valid_time_sql), "invalid_time")
        .when(F.col("temperature_c").isNull(), "invalid_temperature")
    )
