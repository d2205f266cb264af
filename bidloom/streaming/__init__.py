"""Structured Streaming jobs that ingest files from an input folder and incrementally update a table."""
