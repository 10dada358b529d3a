"""Structured Streaming jobs that incrementally update stored tables while the study runs."""
