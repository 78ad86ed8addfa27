"""Batch jobs: each publishes tables and reports in an output folder and returns a summary."""
