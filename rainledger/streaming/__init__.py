"""Structured Streaming jobs: restart-safe micro-batch rollups."""
