"""Structured Streaming jobs: ingest, deduplicate, count and merge as data arrives."""
