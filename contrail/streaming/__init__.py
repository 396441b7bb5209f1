"""Structured Streaming versions of the ingest, cleaning and running reports."""
