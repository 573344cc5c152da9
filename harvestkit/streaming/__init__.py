"""Structured Streaming jobs: incremental harvests and live run status."""
