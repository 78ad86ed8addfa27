"""Ready-made queries: each takes a session and a feed folder and returns a DataFrame.

A module's ``_sql`` neighbour states the same results in plain DuckDB SQL; the tests hold the two together.
"""
