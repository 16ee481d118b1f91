"""Structured Streaming jobs: the review topic in, tables and snapshots out."""
