"""Structured Streaming jobs: features maintained as observations arrive, and the sync applied per micro-batch."""
