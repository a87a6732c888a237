"""Structured Streaming entry points: ingest to bronze and streaming refine."""
