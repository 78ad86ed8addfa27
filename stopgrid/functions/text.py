"""Parsers for feed text fields. They ignore surrounding whitespace and return null for invalid input.

These functions take and return Spark SQL strings, for use with ``selectExpr`` or ``F.expr``. A plan applies them
to about sixty columns, and a SQL string needs one JVM call where the equivalent ``Column`` needs dozens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

PADDING = " \t\r\n"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

INTEGER = r"[+-]?[0-9]{1,9}"
NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN"
TIME = r"[0-9]{1,4}:[0-5]?[0-9]:[0-5]?[0-9]"
YEAR = r"(?:19|[2-9][0-9])[0-9]{2}"
DATE = YEAR + r"[0-9]{4}"
_PAD = r"[ \t\r\n]*+"


def stripped(value: str) -> str:
    """Trim surrounding spaces, tabs and line endings, returning null if the result is empty."""
    return f"nullif(btrim({value}, {PADDING!r}), '')"


def strip_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``line_no`` and the given columns (all others by default), trimming their whitespace."""
    columns = columns or tuple(name for name in df.columns if name != "line_no")
    return df.selectExpr(
        "line_no", *(f"{stripped(name)} AS {name}" for name in columns)
    )


def parse_columns(df: DataFrame, *kept: str, **values: str) -> DataFrame:
    """Select the ``kept`` columns and the named expressions in ``values``, evaluating each once per row.

    Spark inlines a projected column's expression into every filter and null check on it. Generator output
    columns are not inlined, which avoids the repeated evaluation.
    """
    fields = ", ".join(f"{value} AS {name}" for name, value in values.items())
    return df.selectExpr(*kept, f"inline(array(struct({fields})))")


def parse_valid_rows(df: DataFrame, *kept: str, **values: str) -> DataFrame:
    """Apply ``parse_columns`` and drop rows where any parsed value is null."""
    return parse_columns(df, *kept, **values).dropna(subset=list(values))


def strip_byte_order_mark(text: str) -> str:
    return f"if(startswith({text}, '{BYTE_ORDER_MARK}'), substr({text}, 2), {text})"


def matches(text: str, pattern: str) -> str:
    """Check for a full regex match. Unlike ``$``, the end anchor used here rejects a trailing line separator."""
    return rf"rlike({text}, r'\A(?:{pattern})\z')"


def _matches_padded(text: str, pattern: str) -> str:
    return matches(text, f"{_PAD}(?:{pattern}){_PAD}")


def null_unless(condition: str, value: str) -> str:
    return f"if({condition}, {value}, NULL)"


def null_outside_range(value: str, min_value: float, max_value: float) -> str:
    """Return the value if it is within the inclusive range, otherwise null. NaN is always out of range."""
    return null_unless(f"{value} BETWEEN {min_value} AND {max_value}", value)


def integer(text: str) -> str:
    """Parse an optionally signed integer of up to nine digits: ``01`` is 1, ``3.0`` is null."""
    return null_unless(_matches_padded(text, INTEGER), f"try_cast({text} AS int)")


def number(text: str) -> str:
    """Parse a decimal number or ``NaN`` as a double. A decimal comma yields null."""
    return null_unless(_matches_padded(text, NUMBER), f"try_cast({text} AS double)")


def latitude(text: str) -> str:
    return null_outside_range(number(text), -90, 90)


def longitude(text: str) -> str:
    return null_outside_range(number(text), -180, 180)


def clock_time(text: str) -> str:
    """Return the text unchanged if ``seconds`` can parse it, otherwise null."""
    return null_unless(_matches_padded(text, TIME), text)


def seconds(text: str) -> str:
    """Parse ``H:M:S`` as seconds since midnight of the service date. Hours may exceed 24."""
    hour = f"try_cast(substring_index({text}, ':', 1) AS int)"
    minute = (
        f"try_cast(substring_index(substring_index({text}, ':', 2), ':', -1) AS int)"
    )
    second = f"try_cast(substring_index({text}, ':', -1) AS int)"
    return null_unless(
        _matches_padded(text, TIME), f"{hour} * 3600 + {minute} * 60 + {second}"
    )


def leading_hour(text: str) -> str:
    """Parse the integer before the first colon of a time, without validating the rest."""
    pattern = f"{_PAD}{INTEGER}(?:(?s::.*+)|{_PAD})"
    return null_unless(
        matches(text, pattern), f"try_cast(substring_index({text}, ':', 1) AS int)"
    )


def calendar_date(text: str) -> str:
    """Parse ``YYYYMMDD`` as a date. Invalid dates and dates before 1900 yield null."""
    iso_date = f"overlay(overlay(btrim({text}, {PADDING!r}), '-', 7, 0), '-', 5, 0)"
    return null_unless(_matches_padded(text, DATE), f"try_cast({iso_date} AS date)")
