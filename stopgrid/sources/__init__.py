"""Readers for feeds, deliveries and weather files, and storage for job outputs."""
