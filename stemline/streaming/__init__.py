"""Structured Streaming jobs: landing, keyed ingest, scoring and stateful reports."""
