"""Deterministically shuffle a corpus into equal-sized shards using only DataFrame functions.

Rows are numbered in id order, and a keyed Feistel permutation maps each row number to a position.
The shard and slot are derived from the position by division, so no per-shard sort is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopgrid.llm.columns import broadcast_if_small, let
from stopgrid.sources.scratch import materialize

FEISTEL_ROUNDS = 8
# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each document a zero-based ``shard`` and a contiguous ``slot``. Shard sizes differ by at most one row.

    The result depends on the ids, texts and seed, not on input order or partitioning. Every row gets a unique
    slot regardless of its text: null ids are numbered first, ties on id are broken by a hash of the text, and
    duplicate rows are numbered consecutively. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    numbered_df, row_count = _add_row_numbers(docs.drop("shard", "slot"))
    permuted_df = numbered_df.select(
        "document", permute_index(F.col("number"), row_count, seed).alias("position")
    )
    return permuted_df.selectExpr(
        "document.*",
        f"int(position % {shards}) AS shard",
        f"position div {shards} AS slot",
    )


def write_shards(sharded_df: DataFrame, output_path: str) -> None:
    """Write a new directory per shard, with file name order matching slot order. Large shards span multiple tasks."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_path)


def permute_index(index: Column, count: int, seed: int) -> Column:
    """Map ``index`` through a pseudo-random permutation of ``range(count)``.

    The Feistel network permutes the cells of a nearly square grid (Black and Rogaway, "Ciphers with Arbitrary
    Finite Domains", 2002). Out-of-range results are re-encrypted until they are in range (cycle walking). The walk
    is bounded: it visits each out-of-range cell at most once, and there are fewer such cells than grid rows.
    """
    height = math.isqrt(count) + 1
    width = max(1, -(-count // height))
    num_extra_cells = height * width - count

    def feistel_round(cell: Column, round_number: Column) -> Column:
        left = F.call_function("div", cell, F.lit(width))
        right = cell % width
        return (
            right * height
            + (
                left
                + F.pmod(F.xxhash64(F.lit(seed), round_number, right), F.lit(height))
            )
            % height
        )

    def encrypt(cell: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)), cell, feistel_round
        )

    def cycle_walk(start: Column) -> Column:
        steps = F.array_repeat(start, num_extra_cells)
        return F.aggregate(
            steps,
            start,
            lambda cell, _: F.when(cell < count, cell).otherwise(encrypt(cell)),
        )

    return let(
        encrypt(index.cast("long")),
        lambda cell: F.when(cell < count, cell).otherwise(cycle_walk(cell)),
    )


def _add_row_numbers(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return each ``document`` with its zero-based row ``number``, along with the total row count.

    The sorted range partitions are materialized so that executor loss cannot change the numbering. The last
    sort key is only a tiebreaker that lets duplicate rows spread across partitions.
    """
    keyed_df = docs.select(
        F.struct("*").alias("document"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.monotonically_increasing_id().alias("copy"),
    )
    sort_cols = keyed_df.columns[1:]
    sorted_df = keyed_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    local_index = F.monotonically_increasing_id() % (1 << _ROW_BITS)
    sorted_df = materialize(
        sorted_df.select(
            "document",
            F.spark_partition_id().alias("range"),
            local_index.alias("place"),
        )
    )

    partition_sizes_df = sorted_df.groupBy("range").count()
    offset = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    offsets_df = materialize(partition_sizes_df.select("range", offset.alias("start")))
    numbered_df = sorted_df.join(broadcast_if_small(offsets_df), "range").selectExpr(
        "document", "start + place AS number"
    )
    return numbered_df, sorted_df.count()
