"""Structured Streaming jobs that process register rows as they arrive."""
