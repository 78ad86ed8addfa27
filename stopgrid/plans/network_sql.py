"""DuckDB SQL graph queries using recursive CTEs. Suitable for small feeds only."""

from stopgrid.model_sql import MODEL
from stopgrid.sources.feed_sql import build_query

TRANSFER_CLUSTERS = build_query(
    MODEL,
    """
    links AS MATERIALIZED (
        SELECT unnest([from_stop_id, to_stop_id]) AS here, unnest([to_stop_id, from_stop_id]) AS there
        FROM model_transfer WHERE transfer_type < 3),
    connected AS (
        SELECT stop_id, stop_id AS origin FROM model_stop
        UNION SELECT there, origin FROM connected JOIN links ON here = stop_id WHERE origin < there)""",
    select="""
    SELECT stop_id, cluster_id, count(*) OVER members AS cluster_size,
           count(DISTINCT split_part(stop_id, ':', 1)) OVER members AS network_count
    FROM (SELECT stop_id, min(origin) AS cluster_id FROM connected GROUP BY stop_id)
    WINDOW members AS (PARTITION BY cluster_id)""",
)

_EDGES = """
day_calls AS (
    SELECT * FROM model_stop_time JOIN model_trip USING (trip_id) JOIN model_service_date USING (service_id)
    WHERE exception_type = 1 AND service_date = '2025-05-13'),
moves AS MATERIALIZED (
    SELECT a.stop_id AS here, b.stop_id AS there, 1 AS vehicles, a.departure_seconds AS leaves,
           b.arrival_seconds AS arrives, NULL::INTEGER AS walk
    FROM day_calls a JOIN day_calls b ON a.trip_id = b.trip_id AND a.stop_sequence < b.stop_sequence
    WHERE a.pickup_type IS DISTINCT FROM 1 AND b.drop_off_type IS DISTINCT FROM 1
    UNION ALL
    SELECT from_stop_id, to_stop_id, 0, NULL, NULL, coalesce(min_transfer_time, 0)
    FROM model_transfer WHERE transfer_type < 3)"""


def _lowest_cost_sql(
    initial_cost: str, candidate_cost: str, edge_predicate: str
) -> str:
    return f"""
    best(stop_id, cost) USING KEY (stop_id) AS (
        SELECT stop_id, {initial_cost} FROM model_stop WHERE stop_id = 'NAVIZEL:1'
        UNION ALL
        SELECT there, min({candidate_cost})
        FROM best JOIN moves ON here = best.stop_id LEFT JOIN recurring.best known ON known.stop_id = there
        WHERE ({edge_predicate}) AND (known.cost IS NULL OR {candidate_cost} < known.cost) GROUP BY there)"""


RIDES_FROM_HUB = build_query(
    MODEL,
    _EDGES,
    _lowest_cost_sql("0", "best.cost + vehicles", "true"),
    select="SELECT stop_id, cost AS rides FROM model_stop LEFT JOIN best USING (stop_id)",
)

EARLIEST_ARRIVAL_FROM_HUB = build_query(
    MODEL,
    _EDGES,
    _lowest_cost_sql(
        "25200::BIGINT",
        "coalesce(arrives, best.cost + walk)",
        "vehicles = 0 OR leaves BETWEEN best.cost AND arrives",
    ),
    select="SELECT stop_id, cost AS arrival_seconds, cost - 25200 AS travel_seconds FROM best",
)

TRANSFER_WAITS = build_query(
    MODEL,
    """
    arrivals AS (
        SELECT service_date, t.*, trip_id, stop_sequence, arrival_seconds
        FROM model_stop_time JOIN model_transfer t ON from_stop_id = stop_id JOIN model_trip USING (trip_id)
        JOIN model_service_date USING (service_id)
        WHERE transfer_type < 3 AND drop_off_type IS DISTINCT FROM 1 AND exception_type = 1),
    waits AS (
        SELECT a.*, min(d.departure_seconds - a.arrival_seconds) AS wait
        FROM arrivals a LEFT JOIN departures d ON d.stop_id = to_stop_id AND d.service_date = a.service_date
            AND d.trip_id != a.trip_id AND d.departure_seconds >= a.arrival_seconds + coalesce(min_transfer_time, 0)
        GROUP BY ALL)""",
    select="""
    SELECT service_date, from_stop_id, to_stop_id, transfer_type, count(*) AS arrival_count,
           count(*) - count(wait) AS broken_count, min(arrival_seconds) FILTER (wait IS NULL) AS first_broken_seconds,
           min(wait) AS min_wait_seconds, avg(wait) AS mean_wait_seconds, max(wait) AS max_wait_seconds
    FROM waits GROUP BY ALL""",
)
