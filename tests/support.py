"""Helpers for building test DataFrames and comparing results against DuckDB reference queries."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from stopgrid.sources.schemas import RECEIVED_FILE_SCHEMA, FeedFile


def get_sample_feed_path(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple | Mapping[str, Any]]
) -> DataFrame:
    """Build a DataFrame from tuples or mappings. Columns missing from a mapping are null."""
    schema = StructType.fromDDL(schema_ddl)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_raw_lines_df(
    spark: SparkSession, feed_file: FeedFile, columns: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame of raw feed file lines, numbered from 1. Unspecified columns are null."""
    records = [
        {"line_no": line_no, **dict(zip(columns.split(), row))}
        for line_no, row in enumerate(rows, start=1)
    ]
    return make_df(spark, feed_file.schema, records)


def make_timestamp(offset_minutes: int) -> datetime:
    return datetime(2025, 5, 1, tzinfo=timezone.utc) + timedelta(minutes=offset_minutes)


def make_received_files_df(
    spark: SparkSession, *files: tuple[str, str | None]
) -> DataFrame:
    """Build a received files DataFrame from (name, content) pairs, with ids from 1 and timestamps one minute apart."""
    rows = [
        (file_id, name, make_timestamp(file_id), content)
        for file_id, (name, content) in enumerate(files, start=1)
    ]
    return make_df(spark, RECEIVED_FILE_SCHEMA, rows)


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def collect_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    rows = df.select(key_col, value_col).collect()
    assert len(dict(rows)) == len(rows), f"{key_col} repeats"
    return dict(rows)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` is non-empty and matches the DuckDB result, ignoring row order, with a float tolerance of 1e-9."""
    actual, expected = df.toArrow(), run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows > 0

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name].cast(actual[name].type)
        assert actual_col.null_count == expected_col.null_count, name
        if name in float_columns:
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), name
