"""Column expressions and join helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopgrid.operators.keyed import (
    get_hot_key_threshold,
    salted_join,
    get_shuffle_partitions,
)

# At the default row limit, a table with a few numeric columns takes tens of megabytes.
BROADCAST_ROWS_SETTING = "spark.stopgrid.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000
_HOT_KEY_SAMPLE_SIZE = 100


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def total_text_bytes(docs_df: DataFrame) -> int:
    return docs_df.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a document to the given fold. Null IDs belong to no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Spark may otherwise inline it into a lambda and recompute it per element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def map_sliding_windows(
    words: Column, window_size: int, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to each sliding window of ``window_size`` words. The result is empty if there are too few words."""
    starts = F.sequence(F.lit(1), F.size(words) - window_size + 1)
    mapped_windows = F.transform(
        starts, lambda start: func(F.slice(words, start, window_size))
    )
    return F.when(F.size(words) >= window_size, mapped_windows).otherwise(F.array())


def window_hashes(words: Column, window_size: int) -> Column:
    """Compute a 64-bit hash per sliding window. Words are hashed once, and each subsequent pass doubles the span."""

    def extend_span(hashes: Column, span: int) -> Column:
        step = min(span, window_size - span)
        num_windows = F.greatest(F.size(hashes) - step, F.lit(0))
        halves = F.slice(hashes, 1, num_windows), F.slice(hashes, 1 + step, num_windows)
        return F.zip_with(
            *halves, lambda left, right: left.bitwiseXOR(F.shiftleft(right, span))
        )

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for exponent in range((window_size - 1).bit_length()):
        hashes = let(hashes, partial(extend_span, span=1 << exponent))
    return hashes


def spaced(words: Column) -> Column:
    return F.array_join(words, " ")


def broadcast_if_small(
    materialized_df: DataFrame, rows: int | None = None
) -> DataFrame:
    """Broadcast a narrow, materialized DataFrame if it is within the row limit. Otherwise joins shuffle both sides."""
    return (
        F.broadcast(materialized_df)
        if _is_broadcastable(materialized_df, rows)
        else materialized_df
    )


def skew_aware_join(
    rows: DataFrame,
    materialized_df: DataFrame,
    join_key: str,
    salt_col: str,
    row_count: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join possibly skewed ``rows`` to ``materialized_df``, broadcasting the latter if its row count allows.

    Otherwise, detect hot keys from a small sample and spread their rows across all tasks by salting on ``salt_col``.
    """
    if _is_broadcastable(materialized_df, row_count):
        return rows.join(F.broadcast(materialized_df), join_key, how)
    fraction = min(1.0, _HOT_KEY_SAMPLE_SIZE / get_hot_key_threshold(rows))
    key_counts_df = (
        rows.select(join_key)
        .sample(fraction, seed=0)
        .groupBy(join_key)
        .agg((F.count("*") / fraction).alias("size"))
    )
    return salted_join(
        rows,
        materialized_df,
        join_key,
        find_hot_keys(key_counts_df, join_key, "size"),
        salt_col,
        how,
    )


def find_hot_keys(materialized_df: DataFrame, key_col: str, size_col: str) -> list:
    """Return the largest hot keys, capped at the shuffle partition count. Any others fit in an average partition."""
    hot_keys_df = (
        materialized_df.filter(F.col(size_col) > get_hot_key_threshold(materialized_df))
        .orderBy(F.desc(size_col))
        .limit(get_shuffle_partitions(materialized_df))
    )
    return [value for (value,) in hot_keys_df.select(key_col).collect()]


def _is_broadcastable(materialized_df: DataFrame, row_count: int | None) -> bool:
    max_rows = int(
        materialized_df.sparkSession.conf.get(
            BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)
        )
    )
    return (materialized_df.count() if row_count is None else row_count) <= max_rows
