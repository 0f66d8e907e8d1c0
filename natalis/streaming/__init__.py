"""Structured Streaming jobs: staging delivered files as they arrive."""
