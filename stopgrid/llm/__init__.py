"""Prepare a text corpus for language model training: filtering, deduplication, scoring, packing and sharding.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Other columns never
affect the result, regardless of their names, and empty input produces empty output. Nothing else in the library
imports this package.
"""
