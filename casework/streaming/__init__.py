"""Streaming jobs that publish, validate, ingest and merge raw feed lines into curated records."""
