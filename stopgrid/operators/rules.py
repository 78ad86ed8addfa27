"""Constraints of the relational model, defined once and shared by loading, quarantine and violation counts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopgrid.functions.text import (
    calendar_date,
    clock_time,
    integer,
    latitude,
    longitude,
    null_unless,
    parse_columns,
    seconds,
    stripped,
)
from stopgrid.operators.keyed import HotKeys, deduplicate_by_key, with_key_exists_flag

# Maps a raw column's SQL expression to one that returns its typed value, or null if the text is invalid.
Domain = Callable[[str], str]


@dataclass(frozen=True)
class Field:
    """A column with its domain and not-null constraints. ``cleaned`` marks a column that is already parsed."""

    name: str
    domain: Domain | None = None
    required: bool = False
    cleaned: bool = False

    @property
    def is_checked(self) -> bool:
        return self.required or self.domain is not None

    @property
    def given(self) -> str:
        return self.name if self.cleaned else stripped(self.name)

    @property
    def value(self) -> str:
        return self.domain(self.name) if self.domain else self.given

    def violations(self, value_sql: str) -> dict[str, str]:
        """Return the SQL violation condition for each rule on this column, given the SQL of its typed value."""
        conditions = {}
        if self.required:
            conditions["not_null"] = (
                f"{value_sql} IS NULL AND {self.given} IS NULL"
                if self.domain
                else f"{value_sql} IS NULL"
            )
        if self.domain:
            conditions["domain"] = f"{value_sql} IS NULL AND {self.given} IS NOT NULL"
        return conditions


@dataclass(frozen=True)
class TableRules:
    """Validation rules for a table: its fields, primary key and foreign keys."""

    fields: tuple[Field, ...]
    key: tuple[str, ...]
    foreign_keys: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    def screen(
        self, df: DataFrame, hot: HotKeys | None = None, **parent_ids: DataFrame
    ) -> DataFrame:
        """Parse the fields and add ``reject_reason``: the first violated rule as ``rule:column``, or null.

        The ``as_given`` struct preserves the original values. ``parent_ids`` supplies the referenced ids for each
        foreign key not yet flagged by ``with_key_exists_flag``, and ``hot`` their hot keys, if known.
        """
        passthrough_cols = [
            name for name in df.columns if name not in (*self.names, "reject_reason")
        ]
        reject_conditions = {
            f"{rule}:{name}": condition
            for (name, rule), condition in self._violations().items()
        }
        df = self._with_checked_values(df).selectExpr(
            *passthrough_cols,
            *(
                f"{f'_{field.name}' if field.is_checked else field.value} AS {field.name}"
                for field in self.fields
            ),
            f"struct({', '.join(self.names)}) AS as_given",
            f"{_case_when_sql(reject_conditions)} AS reject_reason",
        )
        for name, ids_df in parent_ids.items():
            df = with_key_exists_flag(df, name, ids_df, hot and hot[name])
        if fk_conditions := {
            f"foreign_key:{name}": f"{name}_known IS NOT TRUE"
            for name in self.foreign_keys
        }:
            df = df.withColumn(
                "reject_reason",
                F.expr(f"coalesce(reject_reason, {_case_when_sql(fk_conditions)})"),
            )
        return df

    def count_violations(self, df: DataFrame) -> DataFrame:
        """Count the violating rows for each ``column_name`` and ``rule`` in a single pass."""
        counts_sql = ", ".join(
            f"struct('{name}' AS column_name, '{rule}' AS rule, count_if({condition}) AS violations)"
            for (name, rule), condition in self._violations().items()
        )
        return (
            self._with_checked_values(df)
            .selectExpr(f"array({counts_sql}) AS counts")
            .select(F.inline("counts"))
        )

    def ids(self, validated_df: DataFrame) -> DataFrame:
        """Return each distinct key with a ``loaded`` flag that is true if any of its rows is valid."""
        return validated_df.groupBy(*self.key).agg(
            F.expr("bool_or(reject_reason IS NULL) AS loaded")
        )

    def typed(self, validated_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Return the valid rows, which may still contain duplicate keys."""
        return validated_df.filter("reject_reason IS NULL").selectExpr(
            *self.names, *extra_cols
        )

    def loaded(self, validated_df: DataFrame) -> DataFrame:
        """Return the first valid typed row for each key."""
        return deduplicate_by_key(self.typed(validated_df, "line_no"), self.key)

    def broken(self, validated_df: DataFrame) -> DataFrame:
        """Return the invalid rows with their reject reason and original values as JSON."""
        rejected_df = validated_df.filter("reject_reason IS NOT NULL")
        return rejected_df.selectExpr(
            "line_no", "reject_reason", "to_json(as_given) AS record"
        )

    def dropped(self, validated_df: DataFrame) -> DataFrame:
        """Return all rows that are not loaded: invalid rows and otherwise valid duplicates."""
        first_valid_df = (
            self.typed(validated_df, "line_no")
            .groupBy(*self.key)
            .agg(F.min("line_no").alias("line_no"))
        )
        rejected_df = validated_df.join(first_valid_df, "line_no", "left_anti")
        return self.broken(rejected_df.fillna({"reject_reason": "duplicate_key"}))

    def _with_checked_values(self, df: DataFrame) -> DataFrame:
        return parse_columns(
            df,
            "*",
            **{
                f"_{field.name}": field.value
                for field in self.fields
                if field.is_checked
            },
        )

    def _violations(self) -> dict[tuple[str, str], str]:
        return {
            (field.name, rule): condition
            for field in self.fields
            for rule, condition in field.violations(f"_{field.name}").items()
        }


def one_of_codes(*allowed: int) -> Domain:
    """Build a domain of integer codes. Tries a string match first, which covers most values and is faster than parsing."""
    allowed_strings = tuple(map(str, allowed))
    return lambda text: null_unless(
        f"{text} IN {allowed_strings} OR {integer(text)} IN {allowed}",
        f"try_cast({text} AS int)",
    )


def at_least(min_value: int) -> Domain:
    return lambda text: null_unless(
        f"{integer(text)} >= {min_value}", f"try_cast({text} AS int)"
    )


def _case_when_sql(conditions: dict[str, str]) -> str:
    return f"CASE {' '.join(f'WHEN {condition} THEN {label!r}' for label, condition in conditions.items())} END"


def _departure_time(text: str) -> str:
    not_before_arrival = f"{text} = arrival_time OR {seconds(text)} >= coalesce({seconds('arrival_time')}, 0)"
    return null_unless(not_before_arrival, clock_time(text))


def _optional_fields(*names: str) -> tuple[Field, ...]:
    return tuple(map(Field, names))


def _cleaned_fields(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name, cleaned=True) for name in names)


AGENCY = TableRules(
    (
        Field("agency_id", required=True),
        Field("agency_name", required=True),
        Field("agency_url"),
        Field("agency_timezone", required=True),
        *_optional_fields(
            "agency_lang", "agency_phone", "agency_fare_url", "agency_email"
        ),
    ),
    key=("agency_id",),
)
ROUTE = TableRules(
    (
        Field("route_id", required=True),
        Field("agency_id", required=True),
        Field("route_short_name"),
        Field("route_long_name", required=True),
        Field("route_desc"),
        # Tram, rail, bus and ferry.
        Field("route_type", one_of_codes(0, 2, 3, 4), required=True),
        *_optional_fields("route_url", "route_color", "route_text_color"),
    ),
    key=("route_id",),
    foreign_keys=("agency_id",),
)
STOP = TableRules(
    (
        Field("stop_id", required=True),
        Field("stop_name", required=True),
        Field("stop_lat", latitude, required=True),
        Field("stop_lon", longitude, required=True),
        Field("location_type", one_of_codes(0, 1, 2, 3, 4)),
        Field("wheelchair_boarding", one_of_codes(0, 1, 2)),
        Field("coordinate_status", cleaned=True),
    ),
    key=("stop_id",),
)
SERVICE_DATE = TableRules(
    (
        Field("service_id", required=True),
        Field("date", calendar_date, required=True),
        Field("exception_type", one_of_codes(1, 2), required=True),
    ),
    key=("service_id", "date"),
)
TRIP = TableRules(
    (
        Field("trip_id", required=True),
        Field("route_id", required=True),
        Field("service_id", required=True),
        *_optional_fields("trip_headsign", "trip_short_name"),
        Field("direction_id", one_of_codes(0, 1)),
        Field("block_id"),
        Field("wheelchair_accessible", one_of_codes(0, 1, 2)),
        Field("bikes_allowed", one_of_codes(0, 1, 2)),
        Field("shape_id"),
    ),
    key=("trip_id",),
    foreign_keys=("route_id", "service_id"),
)
TRANSFER = TableRules(
    (
        Field("from_stop_id", required=True),
        Field("to_stop_id", required=True),
        Field("transfer_type", one_of_codes(0, 1, 2, 3), required=True),
        Field("min_transfer_time", at_least(0)),
    ),
    key=("from_stop_id", "to_stop_id", "transfer_type"),
    foreign_keys=("from_stop_id", "to_stop_id"),
)

_CALL_CODES = (
    Field("pickup_type", one_of_codes(0, 1, 2, 3)),
    Field("drop_off_type", one_of_codes(0, 1, 2, 3)),
)

RAW_STOP_TIME = TableRules(
    (
        Field("trip_id", required=True),
        Field("stop_sequence", at_least(1), required=True),
        Field("stop_id", required=True),
        Field("arrival_time", clock_time, required=True),
        Field("departure_time", _departure_time, required=True),
        *_CALL_CODES,
    ),
    key=("trip_id", "stop_sequence"),
)
# Checks that remain after cleaning, which has already parsed times and sequences and deduplicated by key.
STOP_TIME = TableRules(
    (
        Field("trip_id", cleaned=True),
        Field(
            "stop_sequence",
            lambda sequence: null_unless(f"{sequence} > 0", sequence),
            cleaned=True,
        ),
        *_cleaned_fields("stop_id", "arrival_seconds", "departure_seconds"),
        *_CALL_CODES,
    ),
    key=("trip_id", "stop_sequence"),
    foreign_keys=("trip_id", "stop_id"),
)
