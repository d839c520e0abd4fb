"""Structured Streaming jobs that incrementally update tables as files, pages and cards arrive."""
