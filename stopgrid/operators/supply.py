"""Planned departures in the loaded model, aggregated by stop, route, period and mode.

A departure is a stop time that allows boarding, counted once for each date on which its service runs.
Times past midnight stay on their service date. ``calls`` are stop times joined with the ``TRIP_COLUMNS``
of their trip and passed through ``mark_hubs``. Dates and periods without a departure have no row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopgrid.functions.measures import zero_if_null
from stopgrid.functions.timetable import (
    WHEELCHAIR_YES,
    is_pickup_drop_off_allowed,
    period_of_seconds,
)
from stopgrid.operators.keyed import (
    null_safe_isin,
    top_n_rows,
    lookup_join,
    repartition_for_fanout,
)
from stopgrid.operators.service_days import (
    daily_total,
    explode_day_patterns,
    aggregate_by_date,
    active_service_dates,
    with_day_patterns,
)

TRIP_COLUMNS = ("route_id", "service_id", "direction_id", "wheelchair_accessible")
DEFAULT_TOP_N = 20

# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8 percent.
SKETCH_BITS = 14

# Two days, so that nearly every stop's departure times fit in a single bucket.
TIME_BUCKET_SECONDS = 48 * 3600

# Adds label columns to unlabelled metrics. Reports apply it to as few rows as possible.
Labeller = Callable[[DataFrame], DataFrame]


def mark_hubs(calls: DataFrame, hub_ids: Sequence[str | None]) -> DataFrame:
    """Add an ``at_hub`` flag if there are any hubs: skewed stops whose rows must be spread across tasks."""
    return (
        calls.withColumn("at_hub", null_safe_isin("stop_id", hub_ids))
        if hub_ids
        else calls
    )


def filter_boardable(calls: DataFrame) -> DataFrame:
    return calls.filter(is_pickup_drop_off_allowed(F.col("pickup_type")))


def stop_day_supply(
    calls: DataFrame, service_date: DataFrame, stop: DataFrame
) -> DataFrame:
    return with_stop_names(stop_day_figures(calls, service_date), stop)


def stop_period_supply(
    calls: DataFrame, service_date: DataFrame, stop: DataFrame
) -> DataFrame:
    return with_stop_names_and_statuses(stop_period_figures(calls, service_date), stop)


def route_day_supply(
    calls: DataFrame, service_date: DataFrame, route: DataFrame
) -> DataFrame:
    return with_route_names(route_day_figures(calls, service_date), route)


def stop_day_figures(calls: DataFrame, service_date: DataFrame) -> DataFrame:
    """Return departure and route counts and the first and last departure time per stop and date."""
    return _aggregate_stop_metrics(calls, service_date, ["stop_id"])


def stop_period_figures(calls: DataFrame, service_date: DataFrame) -> DataFrame:
    """Return the ``stop_day_figures`` metrics for each period of the day."""
    return _aggregate_stop_metrics(
        _with_period(calls), service_date, ["stop_id", "time_period"]
    )


def route_day_figures(calls: DataFrame, service_date: DataFrame) -> DataFrame:
    """Count departures, trips and served stops per route and date."""
    measures = {"planned_departures": "sum", "trip_count": "sum"}
    distinct_counts = {"served_stop_count": "stop_id"}
    return aggregate_by_date(
        _route_partial_counts(calls),
        active_service_dates(service_date),
        ["route_id"],
        measures,
        distinct_counts,
    )


def with_stop_names(figures: DataFrame, stop: DataFrame) -> DataFrame:
    return _join_labels(figures, stop.select("stop_id", "stop_name"))


def with_stop_names_and_statuses(figures: DataFrame, stop: DataFrame) -> DataFrame:
    return _join_labels(
        figures, stop.select("stop_id", "stop_name", "coordinate_status")
    )


def with_route_names(figures: DataFrame, route: DataFrame) -> DataFrame:
    return _join_labels(
        figures,
        route.selectExpr(
            "route_id", "coalesce(route_short_name, route_long_name) AS route_name"
        ),
    )


def stop_period_departures(
    calls: DataFrame, service_date: DataFrame, stop: DataFrame
) -> DataFrame:
    """Return the ``stop_period_supply`` departures joined with ``stop``. Skipping route counts halves the work."""
    keys = ["stop_id", "time_period"]
    measures = {"planned_departures": "sum"}
    by_service = _aggregate_departures(_with_period(calls), ["service_id", *keys])
    return aggregate_by_date(
        by_service, active_service_dates(service_date), keys, measures, hot="at_hub"
    ).join(stop, "stop_id", "left")


def supply_by_mode(
    calls: DataFrame, service_date: DataFrame, route: DataFrame, stop: DataFrame
) -> DataFrame:
    """Aggregate daily supply by agency and mode. A departure is accessible if both its trip and its stop are."""
    partial_counts = lookup_join(
        _route_partial_counts(calls),
        route.select("route_id", "agency_id", "route_type"),
        "route_id",
    )
    partial_counts = lookup_join(
        partial_counts, stop.select("stop_id", "wheelchair_boarding"), "stop_id", "left"
    ).withColumn(
        "accessible_departures",
        F.when(
            F.col("wheelchair_boarding") == WHEELCHAIR_YES,
            F.col("accessible_trip_departures"),
        ).otherwise(0),
    )
    keys = ["agency_id", "route_type"]
    sums = dict.fromkeys(
        ("planned_departures", "trip_count", "accessible_departures"), "sum"
    )
    distinct_counts = {"route_count": "route_id", "stop_count": "stop_id"}
    supply = aggregate_by_date(
        partial_counts, active_service_dates(service_date), keys, sums, distinct_counts
    )
    return supply.select(
        "service_date",
        *keys,
        "planned_departures",
        "route_count",
        "trip_count",
        "stop_count",
        "accessible_departures",
    )


def daily_supply(calls: DataFrame, service_date: DataFrame) -> DataFrame:
    """Return total ``planned_departures`` per date across all stops."""
    departures = filter_boardable(calls).withColumn("planned_departures", F.lit(1))
    return daily_total(
        departures, active_service_dates(service_date), "planned_departures"
    )


def approx_daily_coverage(calls: DataFrame, service_date: DataFrame) -> DataFrame:
    """Return exact departure counts and approximate distinct stop, route and trip counts per date.

    HyperLogLog sketches are built once per service, then merged for each date.
    """
    sketch_columns = {
        "approx_stops": "stop_id",
        "approx_routes": "route_id",
        "approx_trips": "trip_id",
    }
    by_service = (
        filter_boardable(calls)
        .groupBy("service_id")
        .agg(
            F.count("*").alias("planned_departures"),
            *(
                F.hll_sketch_agg(column, SKETCH_BITS).alias(name)
                for name, column in sketch_columns.items()
            ),
        )
    )
    return (
        by_service.join(active_service_dates(service_date), "service_id")
        .groupBy("service_date")
        .agg(
            F.sum("planned_departures").alias("planned_departures"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_columns
            ),
        )
    )


def stop_service_gaps(calls: DataFrame, service_date: DataFrame) -> DataFrame:
    """Compute the service span and the longest gap between departures per stop and date.

    Departure times are deduplicated, then collected in buckets of ``TIME_BUCKET_SECONDS``, which bounds the
    array size even for the busiest stop. Each sorted array is reused for all dates in a block.
    """
    time_bucket = F.floor(F.col("departure_seconds") / TIME_BUCKET_SECONDS).alias(
        "stretch"
    )
    times = with_day_patterns(
        filter_boardable(calls), active_service_dates(service_date)
    )
    times = times.groupBy("stop_id", "block", "departure_seconds").agg(
        F.bit_or("pattern").alias("pattern")
    )
    timetables = (
        repartition_for_fanout(times, "stop_id", "block")
        .groupBy("stop_id", "block", time_bucket)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("departure_seconds", "pattern"))
            ).alias("timetable"),
            F.bit_or("pattern").alias("pattern"),
        )
    )
    return _longest_gaps(explode_day_patterns(timetables))


def least_served_stop_days(
    stop_days: DataFrame, limit: int = DEFAULT_TOP_N, add_labels: Labeller | None = None
) -> DataFrame:
    order = ["planned_departures", "service_date", "stop_id"]
    stop_days = (
        add_labels(stop_days.orderBy(*order).limit(limit)) if add_labels else stop_days
    )
    report = stop_days.select(
        "service_date", "stop_id", "stop_name", "planned_departures", "route_count"
    )
    return top_n_rows(report, order, limit)


def busiest_route_days(
    route_days: DataFrame,
    limit: int = DEFAULT_TOP_N,
    add_labels: Labeller | None = None,
) -> DataFrame:
    order = [F.desc("planned_departures"), "service_date", "route_id"]
    route_days = (
        add_labels(route_days.orderBy(*order).limit(limit))
        if add_labels
        else route_days
    )
    report = route_days.select(
        "service_date",
        "route_id",
        "route_name",
        "planned_departures",
        "served_stop_count",
    )
    return top_n_rows(report, order, limit)


def reconcile_daily_departures(
    raw_daily: DataFrame, model_daily: DataFrame
) -> DataFrame:
    """Compare daily departures in the raw feed and the model to show how many were dropped by cleaning."""
    raw_count = zero_if_null("departures")
    model_count = zero_if_null("planned_departures")
    return raw_daily.join(model_daily, "service_date", "full").select(
        "service_date",
        raw_count.alias("raw_departures"),
        model_count.alias("model_departures"),
        (raw_count - model_count).alias("difference"),
        F.try_divide(model_count, raw_count).alias("kept_share"),
    )


def weather_days(observations: DataFrame, service_date: DataFrame) -> DataFrame:
    """Aggregate temperatures for each local date with observations, and flag whether any service runs on it."""
    days = observations.groupBy(
        F.substring("observed_at", 1, 10).cast("date").alias("service_date")
    ).agg(
        F.count_distinct("latitude", "longitude").alias("place_count"),
        F.count("*").alias("observation_count"),
        F.min("temperature_c").alias("min_temperature"),
        F.avg("temperature_c").alias("mean_temperature"),
        F.max("temperature_c").alias("max_temperature"),
    )
    active_dates = (
        active_service_dates(service_date)
        .select("service_date", F.lit(True).alias("has_service"))
        .distinct()
    )
    return days.join(active_dates, "service_date", "left").fillna(
        {"has_service": False}
    )


def supply_with_weather(
    observations: DataFrame, calls: DataFrame, service_date: DataFrame
) -> DataFrame:
    """Join ``weather_days`` with each day's planned departures."""
    days = weather_days(observations, service_date).join(
        daily_supply(calls, service_date), "service_date", "left"
    )
    return days.fillna({"planned_departures": 0})


def _with_period(calls: DataFrame) -> DataFrame:
    return calls.withColumn(
        "time_period", period_of_seconds(F.col("departure_seconds"))
    )


def _aggregate_departures(
    calls: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count departures by ``keys``. ``at_hub`` is aggregated, not grouped by, so hubs split off after this shuffle."""
    hub_aggs = (
        [F.bool_or("at_hub").alias("at_hub")] if "at_hub" in calls.columns else []
    )
    return (
        filter_boardable(calls)
        .groupBy(*keys)
        .agg(F.count("*").alias("planned_departures"), *extra_aggs, *hub_aggs)
    )


def _aggregate_stop_metrics(
    calls: DataFrame, service_date: DataFrame, keys: list[str]
) -> DataFrame:
    span_measures = {"first_departure_seconds": "min", "last_departure_seconds": "max"}
    span_aggs = (
        F.expr(f"{function}(departure_seconds) AS {name}")
        for name, function in span_measures.items()
    )
    by_service = _aggregate_departures(
        calls, ["service_id", "route_id", *keys], *span_aggs
    )
    measures = {"planned_departures": "sum", **span_measures}
    supply = aggregate_by_date(
        by_service,
        active_service_dates(service_date),
        keys,
        measures,
        {"route_count": "route_id"},
        hot="at_hub",
    )
    return supply.select(
        "service_date", *keys, "planned_departures", "route_count", *span_measures
    )


def _join_labels(figures: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join ``labels`` on its first column, placing the label columns between the keys and the measures."""
    join_key, *label_columns = labels.columns
    measure_index = figures.columns.index("planned_departures")
    return figures.join(labels, join_key, "left").select(
        *figures.columns[:measure_index],
        *label_columns,
        *figures.columns[measure_index:],
    )


def _longest_gaps(time_buckets: DataFrame) -> DataFrame:
    """Compute gap statistics per stop and date, covering gaps both within and between time buckets."""
    stop_day_keys = ("stop_id", "block", "service_date")
    bucket_stats = (
        time_buckets.selectExpr(
            "*",
            "filter(timetable, each -> getbit(each.pattern, day) = 1).departure_seconds AS times",
        )
        .selectExpr(
            "*",
            "transform(slice(times, 2, size(times)), (later, i) -> later - times[i]) AS gaps",
        )
        .selectExpr(
            *stop_day_keys,
            "size(times) AS count",
            "times[0] AS first",
            "element_at(times, -1) AS last",
            "array_max(gaps) AS gap",
            "element_at(times, int(array_position(gaps, array_max(gaps)))) AS start",
        )
        .withColumn(
            "last_before",
            F.lag("last").over(Window.partitionBy(*stop_day_keys).orderBy("first")),
        )
    )
    boundary_gap_is_longest = "first - last_before >= coalesce(gap, 0)"
    # Rank by gap length, breaking ties by earliest start.
    rank = "shiftleft(bigint(gap), 32) - start"
    return (
        bucket_stats.selectExpr(
            "* EXCEPT (gap, start)",
            "greatest(gap, first - last_before) AS gap",
            f"if({boundary_gap_is_longest}, last_before, start) AS start",
        )
        .groupBy(*stop_day_keys)
        .agg(
            F.expr("sum(count) AS departure_times"),
            F.expr("max(last) - min(first) AS span_seconds"),
            F.expr("max(gap) AS longest_gap_seconds"),
            F.expr(f"max_by(start, {rank}) AS gap_start_seconds"),
            F.expr(
                "try_divide(max(last) - min(first), sum(count) - 1) AS mean_gap_seconds"
            ),
        )
        .selectExpr("service_date", "* EXCEPT (block, service_date)")
    )


def _route_partial_counts(calls: DataFrame) -> DataFrame:
    """Pre-aggregate by service and route: one departure count row per stop, and a trip count row with a null stop.

    Each trip belongs to a single service and route, so the trip counts are additive.
    """
    group_keys = ["service_id", "route_id"]
    accessible_count = F.count_if(F.col("wheelchair_accessible") == WHEELCHAIR_YES)
    by_stop_or_trip = (
        filter_boardable(calls)
        .groupingSets(
            [[*group_keys, "stop_id"], [*group_keys, "trip_id"]],
            *group_keys,
            "stop_id",
            "trip_id",
        )
        .agg(F.count("*").alias("departures"), accessible_count.alias("accessible"))
    )
    is_stop_row = F.col("trip_id").isNull()
    return by_stop_or_trip.groupBy(*group_keys, "stop_id").agg(
        F.sum(F.when(is_stop_row, F.col("departures"))).alias("planned_departures"),
        F.sum(F.when(is_stop_row, F.col("accessible"))).alias(
            "accessible_trip_departures"
        ),
        F.count("trip_id").alias("trip_count"),
    )
