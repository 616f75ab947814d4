"""Structured Streaming jobs over arriving click-log files."""
