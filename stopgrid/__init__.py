"""Spark pipelines that analyse raw GTFS timetables to find under-served stops and forecast planned supply."""
