"""Convert summary DataFrames with a small, fixed row count into JSON documents."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

REPORT_FILE = "report.json"
SUMMARY = "summary"


def collect_records(summary_df: DataFrame) -> list[dict[str, Any]]:
    return [row.asDict(recursive=True) for row in summary_df.collect()]


def collect_sections(summary_df: DataFrame) -> dict[str, dict[str, Any]]:
    """Collect (section, metric, value) rows into a nested ``{section: {metric: value}}`` dict."""
    document: dict[str, dict[str, Any]] = {}
    for section, metric, value in sorted(summary_df.collect()):
        document.setdefault(section, {})[metric] = value
    return document


def round_floats(document: Any, decimals: int) -> Any:
    """Recursively round every float in the document for readability."""
    if isinstance(document, dict):
        return {key: round_floats(value, decimals) for key, value in document.items()}
    if isinstance(document, list):
        return [round_floats(value, decimals) for value in document]
    return round(document, decimals) if isinstance(document, float) else document
