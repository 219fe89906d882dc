"""Structured Streaming jobs: each is restartable from its checkpoint."""
