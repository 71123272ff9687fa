"""Structured Streaming jobs that incrementally update stored tables as booking files arrive."""
