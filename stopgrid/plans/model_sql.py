"""DuckDB SQL queries for the tables of the relational model."""

from stopgrid.model_sql import MODEL
from stopgrid.sources.feed_sql import build_query

AGENCY = build_query(MODEL, select="SELECT * FROM model_agency")
ROUTE = build_query(MODEL, select="SELECT * FROM model_route")
STOP = build_query(MODEL, select="SELECT * FROM model_stop")
SERVICE_DATE = build_query(MODEL, select="SELECT * FROM model_service_date")
TRIP = build_query(MODEL, select="SELECT * FROM model_trip")
STOP_TIME = build_query(MODEL, select="SELECT * FROM model_stop_time")
TRANSFER = build_query(MODEL, select="SELECT * FROM model_transfer")
