"""Read a feed's CSV files into DataFrames, preserving all values and the record order.

Files are always split across tasks. Parsing fails fast instead of attempting repairs: a record with malformed
quoting, or with a different field count than its header, raises an error with the file and record number.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stopgrid.errors import FeedError
from stopgrid.functions.csv_text import (
    split_cells,
    ends_inside_quotes,
    is_complete_record,
    unquoted,
)
from stopgrid.functions.text import BYTE_ORDER_MARK, PADDING, parse_columns
from stopgrid.operators.keyed import get_hot_key_threshold, union_all, with_preceding
from stopgrid.sources.scratch import materialize
from stopgrid.sources.storage import Location

_IS_NOT_BLANK = f"btrim(value, {PADDING!r}) != ''"
_WITHOUT_CR = r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"


class CsvLayout(NamedTuple):
    """A CSV file's header, and whether every line is a complete record."""

    header: tuple[str, ...]
    is_line_by_line: bool


class FeedText:
    """Reader for a CSV file or a directory of part files in name order. Each part is parsed using its own header."""

    def __init__(self, location: Location) -> None:
        self._spark = location.spark
        self._paths = _paths_by_layout(location)
        if not self._paths:
            raise FeedError(f"{location.path} has no header")

    @property
    def headers(self) -> list[tuple[str, ...]]:
        return [layout.header for layout in self._paths]

    def read(self, column_mapping: Mapping[str, str]) -> DataFrame:
        """Return a one-based record number, ``line_no``, plus the columns selected and renamed by ``column_mapping``.

        Other source columns are not materialized. Empty fields and columns missing from a part file are null.
        """
        part_dfs = (
            _parse_records(self._records(layout), layout.header, column_mapping)
            for layout in self._paths
        )
        records = _with_record_numbers(materialize(union_all(part_dfs)))
        _raise_on_first_error(records.filter("fault IS NOT NULL"))
        return records.filter("record_no > 0").select(
            "line_no", *column_mapping.values()
        )

    def _records(self, layout: CsvLayout) -> DataFrame:
        if layout.is_line_by_line:
            return _lines(self._spark, self._paths[layout], _IS_NOT_BLANK)
        return _merge_multiline_records(
            materialize(_lines(self._spark, self._paths[layout], "true"))
        )


def _lines(spark: SparkSession, paths: list[str], predicate: str) -> DataFrame:
    """Read lines matching ``predicate`` with their file path, split offset and an ID consecutive within each split."""
    metadata_exprs = (
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
    )
    row_id_expr = "monotonically_increasing_id() AS tick"
    return (
        spark.read.text(paths, lineSep="\n")
        .filter(predicate)
        .selectExpr("value", *metadata_exprs, row_id_expr)
    )


def _paths_by_layout(location: Location) -> dict[CsvLayout, list[str]]:
    """Group paths by CSV layout. Collects one row per file to the driver, no more than Spark's own file listing."""
    files = _lines(location.spark, [location.path], _IS_NOT_BLANK).groupBy("path")
    files = files.agg(
        F.expr("min_by(value, struct(split, tick))"),
        F.expr(f"bool_and({is_complete_record('value')})"),
    )
    paths = defaultdict(list)
    for path, header, is_line_by_line in sorted(files.collect()):
        names = next(csv.reader(header.removeprefix(BYTE_ORDER_MARK).splitlines()), [])
        paths[
            CsvLayout(tuple(name.strip(PADDING) for name in names), is_line_by_line)
        ].append(unquote(path))
    return paths


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines spanned by a quoted field into one record, without scanning the file sequentially.

    Each line preserves the in-quotes state, toggles it, or resets it to a fixed value. The state at the start
    of a line can therefore be derived from the last reset and the number of toggles since.
    """
    with_prefix_agg = partial(
        with_preceding,
        keys=["path"],
        order=["split", "tick"],
        hot=lines.count() > get_hot_key_threshold(lines),
    )
    continuation_expr = """'"' || value"""
    lines = parse_columns(
        lines,
        "*",
        opens=ends_inside_quotes("value"),
        stays_open=ends_inside_quotes(continuation_expr),
    )
    lines = with_prefix_agg(
        lines, "flips", F.sum, F.expr("int(opens AND NOT stays_open)")
    ).fillna({"flips": 0})
    state_reset = F.expr(
        "if(opens = stays_open, struct(split, tick, int(opens) + flips AS state), NULL)"
    )
    lines = with_prefix_agg(lines, "last_set", F.max, state_reset)
    lines = lines.selectExpr(
        "*", "(coalesce(last_set.state, 0) + flips) % 2 = 1 AS inside"
    )
    lines = lines.filter(f"inside OR {_IS_NOT_BLANK}").selectExpr(
        "*", "NOT if(inside, stays_open, opens) AS ends"
    )
    lines = with_prefix_agg(lines, "record_no", F.sum, F.expr("int(ends)")).fillna(
        {"record_no": 0}
    )
    closes_record = is_complete_record(f"if(inside, {continuation_expr}, value)")
    lines = materialize(
        lines.selectExpr(
            "value", "path", "split", "tick", "record_no", f"{closes_record} AS closes"
        )
    )

    # Fail on an unclosed quote before the rest of the file is aggregated into a single record.
    grouped_lines = lines.groupBy("path", "record_no")
    unclosed_df = grouped_lines.agg(F.bool_or("closes").alias("closed")).filter(
        "NOT closed"
    )
    _raise_on_first_error(
        unclosed_df.withColumn(
            "fault", F.lit("a quoted cell is not closed at the end of a cell")
        )
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("split", "tick", "value")))["value"], "\n"
    )
    return grouped_lines.agg(record_text.alias("value")).selectExpr(
        "value", "path", "0L AS split", "record_no AS tick"
    )


def _parse_records(
    records: DataFrame, header: tuple[str, ...], column_mapping: Mapping[str, str]
) -> DataFrame:
    def extract_field(name: str) -> Column:
        value = (
            unquoted(f"get(cells, {header.index(name)})")
            if name in header
            else "string(NULL)"
        )
        return F.expr(f"nullif({value}, '')")

    parsed_df = parse_columns(
        parse_columns(records, "path", "split", "tick", record=_WITHOUT_CR),
        "*",
        cells=split_cells("record"),
    )
    error_expr = f"if(size(cells) = {len(header)}, NULL, size(cells) || ' cells under a header of {len(header)}')"
    output_columns = (
        extract_field(name).alias(alias) for name, alias in column_mapping.items()
    )
    return parsed_df.select(
        "path", "split", "tick", F.expr(error_expr).alias("fault"), *output_columns
    )


def _with_record_numbers(records: DataFrame) -> DataFrame:
    """Add a per-file ``record_no`` (0 for the header) and a global ``line_no``. Sorts only one row per input split."""
    splits = records.groupBy("path", "split").agg(
        F.count("*").alias("records"), F.min("tick").alias("first_tick")
    )

    def compute_offset(window: Window) -> Column:
        return (
            F.sum("records").over(window.orderBy("path", "split"))
            - F.col("records")
            - F.col("first_tick")
        )

    preceding_headers = F.dense_rank().over(Window.orderBy("path")) - 1
    offsets = {
        "in_part": compute_offset(Window.partitionBy("path")),
        "in_all": compute_offset(Window.partitionBy()) - preceding_headers,
    }
    joined_df = records.join(splits.withColumns(offsets), ["path", "split"])
    return joined_df.selectExpr(
        "*", "tick + in_part AS record_no", "tick + in_all AS line_no"
    )


def _raise_on_first_error(errors_df: DataFrame) -> None:
    if (
        first_error := errors_df.select("path", "record_no", "fault")
        .orderBy("path", "record_no")
        .first()
    ):
        raise FeedError(
            f"{unquote(first_error.path)}, record {first_error.record_no}: {first_error.fault}"
        )
