"""Aggregation of per-service metrics into per-date metrics.

A timetable is compact because one service runs on many dates. Joining it to the dates and then grouping
would shuffle the fully expanded data, and twice for a distinct count. Instead, a service's dates are encoded
as bitmasks, one per block of days, and exploded only after the last shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopgrid.functions.timetable import SERVICE_RUNS
from stopgrid.operators.keyed import (
    shuffle_hash_join,
    repartition_for_fanout,
    estimate_num_partitions,
)

# Nine weeks, the most whole weeks that fit in a 64-bit mask.
BLOCK_DAYS = 63


def active_service_dates(calendar_df: DataFrame) -> DataFrame:
    """Return the active ``service_id`` and ``service_date`` pairs from the model's calendar."""
    return calendar_df.filter(F.col("exception_type") == SERVICE_RUNS).select(
        "service_id", "service_date"
    )


def with_day_patterns(
    df: DataFrame,
    active_dates: DataFrame,
    block_days: int = BLOCK_DAYS,
    origin: date = date(1970, 1, 1),
    tasks: int | None = None,
    hot_services: Sequence | None = None,
) -> DataFrame:
    """Repeat each row for every ``block`` in which its service runs, with a ``pattern`` bitmask of the active days.

    Blocks are identified by their start date and aligned to ``origin``. ``tasks`` and ``hot_services``
    bound the join's partition size on large feeds; see ``shuffle_hash_join``.
    """
    offset_sql = f"pmod(datediff(service_date, DATE '{origin}'), {block_days})"
    patterns_df = active_dates.groupBy(
        "service_id", F.expr(f"date_sub(service_date, {offset_sql}) AS block")
    ).agg(F.expr(f"bit_or(shiftleft(1L, {offset_sql})) AS pattern"))
    return shuffle_hash_join(df, patterns_df, "service_id", tasks, hot_services)


def explode_day_patterns(df: DataFrame, block_days: int = BLOCK_DAYS) -> DataFrame:
    """Explode ``block`` and ``pattern`` into one row per active ``service_date``; ``day`` is the date's bit index."""
    return (
        df.selectExpr("*", f"explode(sequence(0, {block_days - 1})) AS day")
        .filter("getbit(pattern, day) = 1")
        .selectExpr("*", "date_add(block, day) AS service_date")
    )


def aggregate_by_date(
    df: DataFrame,
    active_dates: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    distinct_counts: Mapping[str, str] | None = None,
    hot: str | None = None,
) -> DataFrame:
    """Aggregate rows that have a ``service_id`` by ``service_date`` and ``keys``.

    ``measures`` maps a column to ``sum``, ``min`` or ``max``. ``distinct_counts`` maps an output name to
    the column whose distinct non-null values are counted exactly.

    When the output is larger than the input, set ``hot`` to the column that flags rows whose first key is hot;
    the column may be absent if there are no hot keys. All other rows are shuffled once by that key, then
    aggregated and exploded within their partition, so the output is never shuffled. Hot rows are partially
    aggregated map-side at each step.
    """
    agg_funcs = {**measures, **dict.fromkeys(distinct_counts or (), "sum")}

    def aggregate(subset_df: DataFrame) -> DataFrame:
        if distinct_counts:
            subset_df = _with_distinct_indicators(
                subset_df, [*keys, "block"], measures, distinct_counts
            )
        return _aggregate_day_patterns(
            subset_df.groupBy(*keys, "block", "pattern").agg(
                *_build_agg_exprs(agg_funcs)
            ),
            keys,
            agg_funcs,
        )

    blocks_df = with_day_patterns(df, active_dates)
    if hot is None:
        return aggregate(blocks_df)
    tasks = estimate_num_partitions(df)
    if hot not in df.columns:
        return aggregate(repartition_for_fanout(blocks_df, keys[0], tasks=tasks))
    return aggregate(
        repartition_for_fanout(blocks_df.filter(~F.col(hot)), keys[0], tasks=tasks)
    ).union(aggregate(blocks_df.filter(hot)))


def daily_total(df: DataFrame, active_dates: DataFrame, column: str) -> DataFrame:
    """Sum ``column`` for each date over the rows whose service is active on that date."""
    service_totals = df.groupBy("service_id").agg(F.sum(column).alias(column))
    return (
        active_dates.join(service_totals, "service_id")
        .groupBy("service_date")
        .agg(F.sum(column).alias(column))
    )


def _aggregate_day_patterns(
    df: DataFrame, keys: Sequence[str], agg_funcs: Mapping[str, str]
) -> DataFrame:
    """Group by week with one aggregate per day, which needs far fewer hash lookups than grouping by date."""

    def build_daily_aggs(name: str) -> Column:
        day_exprs = (
            f"{agg_funcs[name]}(if(pattern & {1 << day} != 0, {name}, NULL))"
            for day in range(7)
        )
        return F.expr(f"array({', '.join(day_exprs)}) AS {name}")

    weekly_df = (
        df.selectExpr("*", f"explode(sequence(0, {BLOCK_DAYS - 1}, 7)) AS day")
        .selectExpr(
            *keys,
            *agg_funcs,
            "date_add(block, day) AS block",
            "shiftright(pattern, day) & 127 AS pattern",
        )
        .filter("pattern != 0")
        .groupBy(*keys, "block")
        .agg(*map(build_daily_aggs, agg_funcs), F.expr("bit_or(pattern) AS pattern"))
    )
    return explode_day_patterns(weekly_df, 7).selectExpr(
        "service_date", *keys, *(f"{name}[day] AS {name}" for name in agg_funcs)
    )


def _with_distinct_indicators(
    blocks_df: DataFrame,
    group_keys: Sequence[str],
    measures: Mapping[str, str],
    distinct_counts: Mapping[str, str],
) -> DataFrame:
    """Rewrite distinct counts as sums: each distinct value contributes 1, with the bitwise OR of its rows' patterns."""
    stack_cols = {
        "own_pattern": "pattern",
        **{f"{name}_value": column for name, column in distinct_counts.items()},
    }
    # Unlike grouping sets, the stack generator preserves the input partitioning.
    stack_args = ", ".join(
        column if alias == active_alias else "NULL"
        for active_alias in stack_cols
        for alias, column in stack_cols.items()
    )
    grouped = blocks_df.selectExpr(
        "*", f"stack({len(stack_cols)}, {stack_args}) AS ({', '.join(stack_cols)})"
    ).groupBy(*group_keys, *stack_cols)
    return grouped.agg(*_build_agg_exprs({"pattern": "bit_or", **measures})).selectExpr(
        *group_keys,
        "pattern",
        *(f"if(own_pattern IS NULL, NULL, {name}) AS {name}" for name in measures),
        *(f"if({name}_value IS NULL, 0, 1) AS {name}" for name in distinct_counts),
    )


def _build_agg_exprs(agg_funcs: Mapping[str, str]) -> list[Column]:
    return [F.expr(f"{func}({name}) AS {name}") for name, func in agg_funcs.items()]
