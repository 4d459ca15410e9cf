"""Structured Streaming jobs that incrementally update tables as new rows arrive."""
