from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stopgrid.operators import keyed
from tests.support import (
    get_executed_plan,
    make_df,
    collect_dict,
    settings,
    collect_sorted,
)


@pytest.mark.parametrize("hot", [False, True])
@pytest.mark.parametrize(
    ("combine", "by_hand"), [(F.max, max), (F.sum, sum)], ids=["max", "sum"]
)
def test_with_preceding_matches_python_reference(spark, combine, by_hand, hot):
    rng = random.Random(1)
    rows = [
        (i, rng.choice(["hot"] * 6 + ["a", "b", None]), rng.choice([None, *range(50)]))
        for i in range(300)
    ]
    expected = {}
    for i, key, _ in rows:
        preceding_values = [
            value
            for _, other_key, value in rows[:i]
            if other_key == key and value is not None
        ]
        expected[i] = by_hand(preceding_values) if preceding_values else None

    unordered_df = make_df(
        spark, "turn int, key string, value bigint", rng.sample(rows, len(rows))
    )
    result_df = keyed.with_preceding(
        unordered_df,
        "before",
        combine,
        F.col("value"),
        keys=["key"],
        order=["turn"],
        hot=hot,
    )
    assert collect_dict(result_df, "turn", "before") == expected


def test_detect_hot_keys_finds_keys_exceeding_average_partition_size(
    spark, small_keys_are_hot
):
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, if(id % 2 = 0, ' hub', 'hub'), string(id)) AS stop",
        "string(id % 90) AS trip",
        "'' AS blank",
    )
    assert keyed.detect_hot_keys(df, "stop", "trip", "blank") == {
        "stop": ["hub"],
        "trip": [],
        "blank": [None],
    }
    assert not keyed.has_hot_key(df.limit(0), "stop")


def test_key_that_fits_in_one_task_is_not_hot(spark):
    assert not keyed.has_hot_key(spark.range(900).selectExpr("'hub' AS stop"), "stop")


def test_lookup_join_allows_aqe_skew_join_between_aggregations(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 4 > 0, 'hub', string(id)) AS key", "xxhash64(id) AS load"
    )
    lookup_df = skewed_df.groupBy("key").agg(F.count("*").alias("size"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = (
            keyed.lookup_join(skewed_df, lookup_df, "key")
            .groupBy("key")
            .agg(F.max("load"), F.max("size"))
        )
        assert "skew=true" in get_executed_plan(joined_df)


def test_deduplicate_by_key_preserves_nulls_in_first_row(spark):
    df = make_df(
        spark,
        "line_no int, key string, a string, b int",
        [(7, "k", "late", 1), (2, "k", None, 2)],
    )
    assert collect_sorted(keyed.deduplicate_by_key(df, ["key"])) == [("k", None, 2)]


def test_with_key_exists_flag_propagates_flag_and_never_matches_null(spark):
    df = make_df(spark, "stop string", zip(["a", "b", "c", None]))
    lookup_df = make_df(
        spark, "id string, loaded boolean", [("a", True), ("b", False), (None, True)]
    )
    flagged_df = keyed.with_key_exists_flag(df, "stop", lookup_df)
    assert collect_dict(flagged_df, "stop", "stop_known") == {
        "a": True,
        "b": False,
        "c": None,
        None: None,
    }


def test_with_position_counts_from_one_without_gaps(spark, either_plan):
    ranked_df = keyed.with_position(spark.range(100), [F.desc("id")])
    assert collect_dict(ranked_df, "id", "position") == {
        value: 100 - value for value in range(100)
    }


def test_range_partitions_are_balanced_for_sparse_values(spark):
    df = spark.range(800).selectExpr("id * id * id * 1000 AS line_no")
    partition_ids = [
        part_id
        for _, part_id in collect_sorted(
            df.select("*", keyed.range_partition_id(df, "line_no"))
        )
    ]
    assert partition_ids == sorted(partition_ids)
    assert [partition_ids.count(i) for i in range(8)] == pytest.approx(
        [100] * 8, abs=25
    )


def test_known_hot_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(800).selectExpr(
        "id AS line_no", "if(id < 700, 'hub', string(id)) AS stop_id"
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        flagged_df = keyed.with_key_exists_flag(
            skewed_df,
            "stop_id",
            make_df(spark, "stop_id string", [("hub",), ("700",)]),
            ["hub"],
        )
        partition_ids = [
            part_id
            for (part_id,) in flagged_df.filter("stop_id_known")
            .select(F.spark_partition_id())
            .collect()
        ]
    assert len(partition_ids) == 701 and len(set(partition_ids)) >= 4
