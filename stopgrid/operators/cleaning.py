"""Validate stops and stop times against the rest of the feed. Invalid stops are flagged; invalid stop times are rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopgrid.functions.measures import zero_if_null
from stopgrid.functions.text import (
    integer,
    number,
    null_unless,
    seconds,
    strip_columns,
    stripped,
)
from stopgrid.functions.timetable import (
    INVALID_COORDINATE,
    OUTSIDE_REGION,
    WITHIN_REGION,
)
from stopgrid.operators.keyed import (
    KEY_HASH,
    HotKeys,
    repartition_if_needed,
    preceding_rows_window,
    null_safe_isin,
    with_key_exists_flag,
    range_partition_id,
    estimate_num_partitions,
    with_key_hash,
)
from stopgrid.operators.supply import TRIP_COLUMNS
from stopgrid.settings import CLEANING_REGION, Region
from stopgrid.sources.scratch import materialize

# Stop time reject reasons, in priority order. Only the first match is reported.
(
    MISSING_REFERENCE,
    INVALID_TIME_OR_SEQUENCE,
    ARRIVAL_AFTER_DEPARTURE,
    NON_INCREASING_SEQUENCE,
) = REJECT_REASONS = (
    "missing_reference",
    "invalid_time_or_sequence",
    "arrival_after_departure",
    "non_increasing_sequence",
)

_MAX_VALID_SEQUENCE = "max(if(fault IS NULL, stop_sequence, NULL))"


def distinct_ids(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct trimmed, non-blank values of a raw column."""
    return (
        df.selectExpr(f"{stripped(column)} AS {column}")
        .filter(f"{column} IS NOT NULL")
        .distinct()
    )


def with_coordinate_status(
    stops: DataFrame, region: Region = CLEANING_REGION
) -> DataFrame:
    """Add ``coordinate_status`` to raw stops. Stops on long-distance routes fall outside the region."""
    latitude = F.expr(number("stop_lat"))
    longitude = F.expr(number("stop_lon"))
    status = (
        F.when(latitude.isNull() | longitude.isNull(), INVALID_COORDINATE)
        .when(region.holds(latitude, longitude), WITHIN_REGION)
        .otherwise(OUTSIDE_REGION)
    )
    return stops.withColumn("coordinate_status", status)


def clean_stops(stops: DataFrame, region: Region = CLEANING_REGION) -> DataFrame:
    """Return every stop row with trimmed values and its ``coordinate_status``."""
    columns = (
        "stop_id",
        "stop_name",
        "stop_lat",
        "stop_lon",
        "location_type",
        "wheelchair_boarding",
        "coordinate_status",
    )
    return strip_columns(with_coordinate_status(stops, region), *columns)


def trip_index(validated_trips: DataFrame) -> DataFrame:
    """Build the trip lookup table for stop times, so trip attributes are computed only once per trip.

    ``validated_trips`` must include the route, service and shape lookups. Cleaning uses each trip's first
    row: ``usable_trip`` holds its foreign keys, or is null if any is missing from the feed. The model uses
    the trip's first valid row, ``loaded_trip``.
    """
    references_exist = "route_id_known IS NOT NULL AND service_id_known AND (shape_id IS NULL OR shape_id_known)"
    usable_trip_sql = null_unless(
        references_exist, "struct(service_id, route_id, shape_id)"
    )
    trip_rows = validated_trips.selectExpr(
        "trip_id",
        "line_no",
        f"{null_unless('reject_reason IS NULL', 'line_no')} AS sound_line_no",
        f"{usable_trip_sql} AS usable_trip",
        f"struct({', '.join(TRIP_COLUMNS)}) AS loaded_trip",
    )
    return (
        with_key_hash(trip_rows, "trip_id")
        .groupBy(KEY_HASH, "trip_id")
        .agg(
            F.min_by("usable_trip", "line_no").alias("usable_trip"),
            F.min_by("loaded_trip", "sound_line_no").alias("loaded_trip"),
            F.expr("int(NULL) AS last_sequence"),
        )
    )


def validate_stop_times(
    stop_times: DataFrame,
    trips: DataFrame,
    stop_ids: DataFrame,
    hot: HotKeys,
    num_partitions: int | None = None,
) -> DataFrame:
    """Parse and validate stop times, setting ``reject_reason`` and the ``raw`` values on rejected rows.

    ``trips`` is the ``trip_index``, whose columns are passed through. A trip's sequence check resumes from
    its ``last_sequence``, if that is not null. ``hot`` holds the skewed trip ids and stop ids.
    ``num_partitions`` sets the parallelism of the sort and defaults to an estimate from the input file size.

    A row's sequence must exceed its trip's last accepted sequence. This needs no row-by-row state: a row
    rejected for its sequence never raises the maximum, so the last accepted sequence is the running maximum
    over the preceding rows that pass the other checks.
    """
    df = with_key_hash(_with_known_stops(stop_times, stop_ids, hot), "trip_id")
    df = df.withColumn("fault", _row_level_error())
    if hot["trip_id"]:
        is_hot = null_safe_isin("trip_id", hot["trip_id"])
        range_id = range_partition_id(
            strip_columns(stop_times, "trip_id").filter(is_hot), "line_no"
        )
        df, trips = _split_hot_trips(df, trips, is_hot, range_id)

    # The window, the join and the index all share one shuffle and one sort.
    trip_keys = [KEY_HASH, "trip_id"]
    num_partitions = num_partitions or estimate_num_partitions(stop_times)
    df = repartition_if_needed(df, num_partitions, *trip_keys)
    trips = repartition_if_needed(trips, num_partitions, *trip_keys)
    df = df.withColumn(
        "reached",
        F.expr(_MAX_VALID_SEQUENCE).over(preceding_rows_window(trip_keys, ["line_no"])),
    )
    df = df.join(trips.hint("merge"), trip_keys, "left")
    reason = F.coalesce(
        F.when(F.col("usable_trip").isNull(), MISSING_REFERENCE),
        F.col("fault"),
        F.when(
            F.col("stop_sequence") <= F.greatest("reached", "last_sequence"),
            NON_INCREASING_SEQUENCE,
        ),
    )
    validated = df.withColumn("reject_reason", reason).drop(
        KEY_HASH, "fault", "reached", "last_sequence"
    )
    return validated.withColumn(
        "raw",
        F.expr(
            null_unless(
                "reject_reason IS NOT NULL", f"coalesce(raw, {_canonical_line_sql()})"
            )
        ),
    )


def accepted_stop_times(validated: DataFrame) -> DataFrame:
    """Return accepted rows with their trip's foreign keys. Pickup and drop-off types remain unvalidated strings."""
    return validated.filter("reject_reason IS NULL").selectExpr(
        "line_no",
        "trip_id",
        "usable_trip.*",
        "stop_id",
        "stop_sequence",
        "arrival_seconds",
        "departure_seconds",
        *(f"{stripped(name)} AS {name}" for name in ("pickup_type", "drop_off_type")),
    )


def rejected_stop_times(validated: DataFrame) -> DataFrame:
    """Return rejected rows with their raw source values and reject reason."""
    return validated.filter(F.col("reject_reason").isNotNull()).select(
        "line_no", "raw.*", "reject_reason"
    )


def trip_coverage(trip_ids: DataFrame, validated: DataFrame) -> DataFrame:
    """Count the stop times read and accepted per trip. A trip needs at least two to be usable."""
    counts = validated.groupBy("trip_id").agg(
        F.count("*").alias("lines_read"),
        F.count_if(F.col("reject_reason").isNull()).alias("lines_accepted"),
    )
    accepted = zero_if_null("lines_accepted")
    return trip_ids.join(counts, "trip_id", "left").select(
        "trip_id",
        zero_if_null("lines_read").alias("lines_read"),
        accepted.alias("lines_accepted"),
        F.when(accepted == 0, "no_stop_times")
        .when(accepted == 1, "single_stop")
        .otherwise("ok")
        .alias("coverage"),
    )


def _with_known_stops(
    stop_times: DataFrame, stop_ids: DataFrame, hot: HotKeys
) -> DataFrame:
    """Parse stop times and add ``stop_id_known``: whether the stop is loaded, or null if it is not in the feed.

    Rows are joined against the stops that are not loaded. That set is usually small enough to avoid a shuffle.
    """
    referenced_stops = with_key_exists_flag(
        distinct_ids(stop_times, "stop_id"), "stop_id", stop_ids, []
    )
    unloaded_stops = referenced_stops.filter("stop_id_known IS NOT TRUE").selectExpr(
        "stop_id", "stop_id_known IS NOT NULL AS defined"
    )
    parsed = with_key_exists_flag(
        _parse_stop_times(stop_times),
        "stop_id",
        materialize(unloaded_stops),
        hot["stop_id"],
    )
    is_loaded = null_unless(
        "stop_id IS NOT NULL AND stop_id_known IS NOT FALSE", "stop_id_known IS NULL"
    )
    return parsed.withColumn("stop_id_known", F.expr(is_loaded))


def _parse_stop_times(stop_times: DataFrame) -> DataFrame:
    """Parse stop times. To avoid doubling the shuffle, ``raw`` is null where ``_canonical_line_sql`` can rebuild it."""
    parsed = stop_times.selectExpr(
        "line_no",
        "struct(trip_id, stop_id, stop_sequence, arrival_time, departure_time) AS raw",
        f"{stripped('trip_id')} AS trip_id",
        f"{stripped('stop_id')} AS stop_id",
        f"{integer('stop_sequence')} AS stop_sequence",
        f"{seconds('arrival_time')} AS arrival_seconds",
        # Times are the most expensive values to parse, and departure usually equals arrival, so reuse the result.
        f"if(departure_time = arrival_time, arrival_seconds, {seconds('departure_time')}) AS departure_seconds",
        "pickup_type",
        "drop_off_type",
    )
    canonical_checks = [
        f"raw.{name} = string({name})"
        for name in ("trip_id", "stop_id", "stop_sequence")
    ]
    for event in ("arrival", "departure"):
        raw_time = f"raw.{event}_time"
        canonical_checks += [
            f"{event}_seconds IS NOT NULL",
            f"octet_length({raw_time}) = 8",
            f"{stripped(raw_time)} = {raw_time}",
        ]
        canonical_checks += [
            f"substr({raw_time}, {position}, 1) = ':'" for position in (3, 6)
        ]
    return parsed.withColumn(
        "raw", F.expr(f"if({' AND '.join(canonical_checks)}, NULL, raw)")
    )


def _canonical_line_sql() -> str:
    """Return SQL that formats a row's parsed values as unpadded strings, with times as ``HH:MM:SS``."""
    time_template = (
        "format_string('%02d:%02d:%02d', {0} div 3600, {0} div 60 % 60, {0} % 60)"
    )
    time_exprs = (
        f"{time_template.format(f'{event}_seconds')} AS {event}_time"
        for event in ("arrival", "departure")
    )
    return f"struct(trip_id, stop_id, string(stop_sequence) AS stop_sequence, {', '.join(time_exprs)})"


def _split_hot_trips(
    stop_times: DataFrame, trips: DataFrame, is_hot: Column, range_id: Column
) -> tuple[DataFrame, DataFrame]:
    """Salt hot trips by ``range_id``, carrying the maximum sequence of earlier ranges forward in ``last_sequence``."""
    salt = F.when(is_hot, range_id).otherwise(0)
    ranges = stop_times.filter(is_hot).groupBy("trip_id", salt.alias("salt"))
    range_max = ranges.agg(F.expr(f"{_MAX_VALID_SEQUENCE} AS own"))
    preceding_max = range_max.select(
        "trip_id",
        "salt",
        F.max("own").over(preceding_rows_window(["trip_id"], ["salt"])).alias("before"),
    )
    column_updates = {
        KEY_HASH: F.col(KEY_HASH).bitwiseXOR(zero_if_null("salt")),
        "last_sequence": F.greatest("last_sequence", "before"),
    }
    return (
        stop_times.withColumn(KEY_HASH, F.col(KEY_HASH).bitwiseXOR(salt)),
        trips.join(preceding_max, "trip_id", "left")
        .withColumns(column_updates)
        .drop("salt", "before"),
    )


def _row_level_error() -> Column:
    """Return the reject reason from the checks that do not depend on the trip or on other rows."""
    arrival = F.col("arrival_seconds")
    departure = F.col("departure_seconds")
    return (
        F.when(F.col("stop_id_known").isNull(), MISSING_REFERENCE)
        .when(
            arrival.isNull() | departure.isNull() | F.col("stop_sequence").isNull(),
            INVALID_TIME_OR_SEQUENCE,
        )
        .when(arrival > departure, ARRIVAL_AFTER_DEPARTURE)
    )
