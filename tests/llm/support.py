"""Synthetic test documents and helpers for reading sample tables as Python values."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

Document = tuple[int | None, str | None]

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "document shard slot range place copy hash text_hash kept score label id group n_lines n_dropped n_words block "
    "item_id shingles start ids pool spans signature a.b"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "an be ci do er fu ga hi jo ka lé mo nu or pa ri sa tü un ve".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate `num_words` synthetic words, grouped into sentences."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


# Null, empty and whitespace-only texts, a null id, a duplicate row, a negative id and a very long text.
EDGE_CASE_ROWS: list[Document] = [
    (901, None),
    (902, ""),
    (903, " \t\n\x0b\x0c\r "),
    (None, generate_text(30, 904)),
    (905, generate_text(30, 905)),
    (905, generate_text(30, 905)),
    (-906, "İ ß \x00 😀 x"),
    (907, generate_text(60_000, 907)),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a documents DataFrame with an extra literal column for each name in CONFLICTING_COLUMNS."""
    return make_df(spark, "doc_id long, text string", rows).select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def read_sample_rows(
    data_dir: str, table_name: str = "documents", *columns: str
) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns or ("doc_id", "text"))
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def ngrams(tokens: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]
