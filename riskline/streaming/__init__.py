"""Structured Streaming jobs: checkpointed scoring, landing, monitoring and running aggregates."""
