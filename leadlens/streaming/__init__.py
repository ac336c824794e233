"""Structured Streaming jobs that score bulk-lead files as they arrive."""
