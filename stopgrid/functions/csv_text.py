"""Spark SQL expressions that parse a column of CSV text into records and fields.

Spark's CSV reader expects files with a common header, but each row of a delivery table contains an entire
file with its own header. The regexes use possessive quantifiers to keep stack usage constant regardless
of field or file length.
"""

from __future__ import annotations

from stopgrid.functions.text import matches, strip_byte_order_mark

# A quote is special only at the start of a field. An unclosed quote is treated as literal text.
_QUOTED = r'"(?:[^"]++|"")*+"'
_CELL = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_CELL}(?:,{_CELL})*+)"

# In strict parsing, a quoted field must end at its closing quote.
_OPEN_CELL = r'"(?:[^"]++|"")*+'
_STRICT_CELL = rf'(?:{_OPEN_CELL}"|(?!")[^,]*+)'


def is_complete_record(line: str) -> str:
    """Check whether every quoted field in a line ends with its closing quote."""
    pattern = rf"{_STRICT_CELL}(?:,{_STRICT_CELL})*+\r?"
    return f"""(NOT contains({line}, '"') OR {matches(line, pattern)})"""


def ends_inside_quotes(line: str) -> str:
    """Check whether an otherwise well-formed line ends in an unclosed quoted field."""
    return matches(line, f"(?:{_STRICT_CELL},)*+{_OPEN_CELL}")


def split_records(content: str) -> str:
    """Split file content into an array of record strings, header first, skipping empty lines."""
    return f"regexp_extract_all({strip_byte_order_mark(content)}, r'{_RECORD}', 1)"


def first_record(content: str) -> str:
    """Extract the header record, or null if the file has none."""
    return (
        f"nullif(regexp_extract({strip_byte_order_mark(content)}, r'{_RECORD}', 1), '')"
    )


def split_cells(record: str) -> str:
    """Split a record into an array of fields, preserving quotes."""
    quote_aware_split = f"regexp_extract_all({record} || ',', r'({_CELL}),', 1)"
    return f"""if(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def unquoted(field: str) -> str:
    return f"""if({field} LIKE '"%"', replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""
