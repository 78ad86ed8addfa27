"""Tests for the library. All timetables, files and requests defined in the tests are synthetic."""
