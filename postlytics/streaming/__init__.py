"""Structured Streaming jobs: feed ingest, live counts, topic archiving and collection."""
