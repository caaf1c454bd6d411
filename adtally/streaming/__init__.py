"""Structured Streaming jobs: topic to hourly report deltas, replay-safe sinks."""
