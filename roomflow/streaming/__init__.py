"""Structured Streaming jobs: destination statistics, raw archive, console,
current-statistics merge, message counts and topic backfill."""
