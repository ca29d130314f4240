"""Structured Streaming jobs that incrementally update tables between daily runs."""
