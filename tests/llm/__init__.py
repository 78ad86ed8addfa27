"""Tests for the corpus operators. All text generated by the tests is synthetic."""
