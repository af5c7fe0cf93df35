"""Structured Streaming jobs: continuous export loading and the current-state listing table."""
