"""Structured Streaming jobs: continuous loads, running channel totals and store upserts."""
