"""Structured Streaming jobs that incrementally update models and tables as new files arrive."""
