"""Incremental jobs: Structured Streaming fact upkeep, late-data backfill, replays."""
