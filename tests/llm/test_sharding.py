from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stopgrid.llm import queries
from stopgrid.llm.sharding import permute_index, shuffle_into_shards, write_shards
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    read_sample_rows,
)
from tests.support import sort_rows, settings, collect_sorted

ROWS = [
    *((i * 7, f"text {i}") for i in range(300)),
    *EDGE_CASE_ROWS,
    *[(5, "one of many")] * 150,
]
RESULT_COLUMNS = ("doc_id", "text", "shard", "slot")


@pytest.mark.parametrize("count", [1, 2, 3, 5, 16, 17, 101, 4097])
def test_permute_index_is_bijective(spark, count):
    assert collect_sorted(
        spark.range(count).select(permute_index(F.col("id"), count, 1))
    ) == [(i,) for i in range(count)]


def test_permuted_indices_are_uncorrelated_and_uniform_over_large_range(spark):
    count = 10**12 + 1
    permuted_indices = np.array(
        spark.range(count - 5000, count)
        .select(permute_index(F.col("id"), count, 1))
        .collect()
    )[:, 0]
    assert (
        len(set(permuted_indices)) == 5000
        and 0 <= permuted_indices.min()
        and permuted_indices.max() < count
    )
    assert abs(np.corrcoef(permuted_indices[1:], permuted_indices[:-1])[0, 1]) < 0.05
    assert np.histogram(permuted_indices, 5, (0, count))[0].min() > 900


def test_assigns_unique_slots_and_layout_depends_only_on_seed(spark):
    docs_df = make_documents_df(spark, ROWS)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sharded_df = shuffle_into_shards(docs_df, 3)
    assignments = collect_sorted(sharded_df, *RESULT_COLUMNS)
    assert Counter(row[:2] for row in assignments) == Counter(ROWS)
    assert sorted(slot * 3 + shard for *_, shard, slot in assignments) == list(
        range(len(ROWS))
    )
    first_row = sharded_df.first()
    assert all(
        first_row[name] == name
        for name in CONFLICTING_COLUMNS
        if name not in RESULT_COLUMNS
    )

    assert (
        collect_sorted(shuffle_into_shards(docs_df.repartition(5), 3), *RESULT_COLUMNS)
        == assignments
    )
    assert (
        collect_sorted(shuffle_into_shards(docs_df, 3, seed=1), *RESULT_COLUMNS)
        != assignments
    )


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        shuffle_into_shards(make_documents_df(spark, ROWS[:300]), 2),
        str(tmp_path / "shards"),
    )
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(150))


def test_empty_input_returns_no_rows(spark):
    assert shuffle_into_shards(make_documents_df(spark, []), 8).count() == 0


def test_shard_layout_reports_size_and_checksum_per_document(spark, small_feed):
    layout_df = queries.shard_layout(spark, small_feed)
    encoded_docs = (
        (doc_id, text.encode()) for doc_id, text in read_sample_rows(small_feed)
    )
    expected = sort_rows(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded_docs
    )
    assert (
        collect_sorted(layout_df, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
