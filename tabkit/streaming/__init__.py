"""Structured Streaming jobs: ingest, running counters and scoring with checkpointed state."""
