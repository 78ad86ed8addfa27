"""Skew-resistant per-key operators: deduplication, joins, repartitioning and running aggregates."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stopgrid.functions.text import stripped
from stopgrid.sources.scratch import materialize
from stopgrid.sources.storage import Location

# Keys with fewer rows than this threshold are never worth splitting across tasks.
HOT_KEY_SETTING = "spark.stopgrid.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
_SAMPLE_ROWS_PER_HOT_KEY = 100

# A timetable is at least 10x larger in memory than on disk, and adaptive execution (AQE) only sees the compressed size.
TASK_INPUT_SETTING = "spark.stopgrid.inputBytesPerTask"
DEFAULT_TASK_INPUT_BYTES = 8 << 20

KEY_HASH = "_key_hash"

HotKeys = dict[str, list[str | None]]
JoinFn = Callable[[DataFrame], DataFrame]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: str = "line_no"
) -> DataFrame:
    """Keep the row with the lowest ``order`` per key and drop that column. Duplicates are combined map-side."""
    value_cols = [name for name in rows.columns if name not in (*keys, order)]
    return rows.groupBy(*keys).agg(
        *(F.expr(f"min_by({name}, {order}) AS {name}") for name in value_cols)
    )


def sized_deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Run ``deduplicate_by_key`` on file-backed rows, keeping partition size bounded as the input grows.

    With few duplicates, map-side aggregation only forces each task to sort its entire input. Large files are
    therefore repartitioned first: by key, or evenly for rows with a hot key.
    """
    tasks = estimate_num_partitions(rows, growth=8)
    hot_keys = detect_hot_keys(rows, key)[key] if tasks else []
    if not hot_keys:
        return deduplicate_by_key(repartition_if_needed(rows, tasks, key), [key])
    is_hot = null_safe_isin(key, hot_keys)
    splits = repartition_if_needed(
        rows.filter(~is_hot), tasks, key
    ), repartition_if_needed(rows.filter(is_hot), tasks, "line_no")
    return union_all(deduplicate_by_key(split, [key]) for split in splits)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows with a potentially skewed ``key`` to a lookup table that has few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise AQE splits skewed partitions, but
    only if the join has its own shuffle on both sides and nothing downstream relies on its partitioning.
    A deduplicated lookup table or a later ``groupBy`` on the same key would silently disable that
    optimization. Adding the key's hash to the join keys forces dedicated shuffles, and lets the join sort
    by a number rather than by ids that share a long prefix.
    """
    return (
        with_key_hash(rows, key)
        .join(with_key_hash(lookup_df, key), [KEY_HASH, key], how)
        .drop(KEY_HASH)
    )


def sized_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, source_df: DataFrame
) -> DataFrame:
    """Run an inner ``lookup_join`` against a table too large to broadcast, keeping partition size bounded.

    ``source_df`` is the file-backed table that ``rows`` derives from, where hot keys are cheapest to detect.
    """
    tasks = estimate_num_partitions(source_df, lookup_df)
    if not tasks:
        # Force a sort-merge join: stop times compress so well that Spark may broadcast them instead of the lookup table.
        return lookup_join(rows, lookup_df.hint("merge"), key)
    return shuffle_hash_join(
        rows, lookup_df, key, tasks, detect_hot_keys(source_df, key)[key]
    )


def shuffle_hash_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    tasks: int | None,
    hot: Sequence | None,
) -> DataFrame:
    """Run an inner shuffle hash join: each task holds one partition of ``lookup_df`` and streams ``rows`` unsorted.

    Uses ``tasks`` partitions if the ``hot`` keys are known. Otherwise AQE detects the skew and chooses the
    partition count. Falls back to a plain ``lookup_join`` if ``tasks`` is not set.
    """
    if not tasks:
        return lookup_join(rows, lookup_df, key)
    if hot is None:
        return lookup_join(rows, lookup_df.hint("shuffle_hash"), key)
    _, join = _partition_for_join(rows, key, tasks, hot)
    return join(lookup_df)


@contextmanager
def repeated_lookup(rows: DataFrame, key: str) -> Iterator[JoinFn]:
    """Yield a function that inner-joins file-backed rows to a lookup table, for reuse with several tables.

    The rows are shuffled once and cached on the executors until the context exits. Each lookup table is shuffled
    to match, whereas broadcasting would route every table through the driver.
    """
    partitioned_df, join = _partition_for_join(
        rows,
        key,
        estimate_num_partitions(rows) or rows.rdd.getNumPartitions() or 1,
        detect_hot_keys(rows, key)[key],
    )
    try:
        # Spark only knows the partitioning of a cached DataFrame once it is materialized.
        partitioned_df.persist().count()
        yield join
    finally:
        partitioned_df.unpersist()


def _partition_for_join(
    rows: DataFrame, key: str, tasks: int, hot: Sequence
) -> tuple[DataFrame, JoinFn]:
    """Return the rows repartitioned by key with hot keys salted, and a function that joins a lookup table to them."""
    num_salts = F.when(null_safe_isin(key, hot), tasks).otherwise(1)
    salted_df = rows.withColumn(
        "_lane", F.pmod(F.hash(*rows.columns), num_salts)
    ).repartition(tasks, key, "_lane")
    salt_values = F.explode(F.sequence(F.lit(0), num_salts - 1))

    def join(lookup_df: DataFrame) -> DataFrame:
        replicated_df = lookup_df.withColumn("_lane", salt_values).repartition(
            tasks, key, "_lane"
        )
        return salted_df.join(replicated_df.hint("shuffle_hash"), [key, "_lane"]).drop(
            "_lane"
        )

    return salted_df, join


def with_key_hash(rows: DataFrame, key: str) -> DataFrame:
    return rows.selectExpr("*", f"xxhash64({key}) AS {KEY_HASH}")


def with_key_exists_flag(
    rows: DataFrame,
    key: str,
    ids_df: DataFrame,
    hot: Sequence[str | None] | None = None,
) -> DataFrame:
    """Add ``<key>_known``, which is null unless the key exists in ``ids_df``. The ids must be distinct.

    Matched rows get true, or the value of the optional second column of ``ids_df``. If the ``hot`` keys are
    known, their rows are salted by ``line_no``. If ``hot`` is empty, the join can reuse the shuffle that
    deduplicated the ids.
    """
    flags_df = (
        ids_df if len(ids_df.columns) == 2 else ids_df.selectExpr("*", "true")
    ).toDF(key, f"{key}_known")
    if hot is None:
        return lookup_join(rows, flags_df, key, "left")
    return salted_join(rows, flags_df, key, hot, "line_no", "left")


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot: Sequence,
    salt_col: str,
    how: str,
) -> DataFrame:
    """Join on ``key``, salting the ``hot`` keys by ``salt_col`` and replicating their lookup rows for each salt."""
    if not hot:
        return rows.join(lookup_df, key, how)
    num_salts = F.when(
        null_safe_isin(key, hot), get_shuffle_partitions(rows)
    ).otherwise(1)
    replicated_df = lookup_df.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        rows.withColumn("_lane", F.pmod(F.hash(salt_col), num_salts))
        .join(replicated_df, [key, "_lane"], how)
        .drop("_lane")
    )


def range_partition_id(rows: DataFrame, column: str) -> Column:
    """Return the index of each value's approximate quantile range, with one range per shuffle partition."""
    num_ranges = get_shuffle_partitions(rows)
    quantiles = [i / num_ranges for i in range(1, num_ranges + 1)]
    upper_bounds = F.lit(
        rows.agg(F.percentile_approx(column, quantiles, 10 * num_ranges)).first()[0]
        or [0]
    )
    search_steps = F.lit([1 << bit for bit in reversed(range(num_ranges.bit_length()))])

    def bisect(index: Column, step: Column) -> Column:
        return index + F.when(
            F.get(upper_bounds, index + step - 1) < F.col(column), step
        ).otherwise(0)

    return F.aggregate(search_steps, F.lit(0), bisect)


def repartition_for_fanout(
    rows: DataFrame, *keys: str, tasks: int | None = None
) -> DataFrame:
    """Repartition explicitly before a fan-out, since AQE would coalesce partitions based on their current size."""
    return rows.repartition(tasks or get_shuffle_partitions(rows), *keys)


def estimate_num_partitions(*dfs: DataFrame, growth: int = 1) -> int | None:
    """Estimate a partition count from the input file sizes, or return None if one task per core is enough.

    ``growth`` is a multiplier for steps that need more memory than usual.
    """
    spark = dfs[0].sparkSession
    input_bytes = sum(
        Location(spark, unquote(file)).size() for df in dfs for file in df.inputFiles()
    )
    tasks = (
        growth
        * input_bytes
        // int(spark.conf.get(TASK_INPUT_SETTING, str(DEFAULT_TASK_INPUT_BYTES)))
        + 1
    )
    return (
        max(tasks, get_shuffle_partitions(dfs[0]))
        if tasks > spark.sparkContext.defaultParallelism
        else None
    )


def repartition_if_needed(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by ``keys`` if ``tasks`` is set (see ``estimate_num_partitions``), else return the rows unchanged."""
    return rows.repartition(tasks, *keys) if tasks else rows


def get_hot_key_threshold(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def detect_hot_keys(rows: DataFrame, *columns: str) -> HotKeys:
    """Return, for each string column, the stripped values that have too many rows for a single task.

    The estimate uses a small sample and only affects the choice of plan, never the results. A hot key holds more
    rows than an average shuffle partition, so a column has fewer hot keys than there are shuffle partitions.
    """
    threshold = get_hot_key_threshold(rows)
    num_partitions = get_shuffle_partitions(rows)
    fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / threshold)
    # The count of the constant at position 0 gives the total sample size.
    values_sql = ", ".join(["''", *map(stripped, columns)])
    sample_df = (
        rows.select(*columns)
        .sample(fraction, seed=0)
        .selectExpr(f"posexplode(array({values_sql})) AS (place, value)")
    )
    counts_df = sample_df.groupBy("place", "value").count()
    top_counts = (
        counts_df.orderBy(F.desc("count"), "place")
        .limit(num_partitions * len(columns) + 1)
        .collect()
    )

    hot_keys: HotKeys = {name: [] for name in columns}
    for position, value, count in top_counts[1:]:
        if count > max(threshold * fraction, top_counts[0]["count"] / num_partitions):
            hot_keys[columns[position - 1]].append(value)
    return hot_keys


def has_hot_key(rows: DataFrame, column: str) -> bool:
    return bool(detect_hot_keys(rows, column)[column])


def null_safe_isin(column: str, values: Sequence) -> Column:
    """Like ``isin``, but treats null as a regular value and never returns null."""
    value = F.col(column)
    return F.when(value.isNull(), None in values).otherwise(
        value.isin([v for v in values if v is not None])
    )


def preceding_rows_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_preceding(
    rows: DataFrame,
    name: str,
    combine: Callable[[Column], Column],
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    hot: bool,
) -> DataFrame:
    """Add column ``name`` with the running aggregate of ``value`` over each key's preceding rows.

    ``combine`` is ``F.min``, ``F.max`` or ``F.sum``. Without hot keys this is a single window. With them, the
    rows are range-partitioned and each partition gets a seed row that aggregates the key's earlier partitions,
    so no task processes an entire hot key. ``order`` must be unique within a key.
    """
    if not hot:
        return rows.withColumn(
            name, combine(value).over(preceding_rows_window(keys, order))
        )

    partitioned_df = rows.withColumn(name, value).repartitionByRange(*keys, *order)
    partitioned_df = materialize(
        partitioned_df.withColumn("_slice", F.spark_partition_id())
    )
    agg_expr = combine(F.col(name))
    seeds_df = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(agg_expr.alias(name))
        .withColumns(
            {
                name: agg_expr.over(preceding_rows_window(keys, ["_slice"])),
                "_seed": F.lit(True),
            }
        )
        .filter(F.col(name).isNotNull())
    )
    partition_window = preceding_rows_window(
        [*keys, "_slice"], [F.asc_nulls_last("_seed"), *order]
    )
    seeded_df = union_all([partitioned_df, seeds_df]).withColumn(
        name, agg_expr.over(partition_window)
    )
    return seeded_df.filter(F.col("_seed").isNull()).drop("_slice", "_seed")


def with_position(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``position``, a 1-based global row number that scales to any input size. ``order`` must be unique."""
    rows = materialize(rows)
    is_large = rows.count() > get_hot_key_threshold(rows)
    running_count_df = with_preceding(
        rows, "position", F.sum, F.lit(1), keys=[], order=order, hot=is_large
    )
    return running_count_df.withColumn("position", F.coalesce("position", F.lit(0)) + 1)


def top_n_rows(rows: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``position``. Each task emits only its local top ``n``."""
    position = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(n).select(position.alias("position"), "*")


def get_shuffle_partitions(rows: DataFrame) -> int:
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
