"""Structured Streaming jobs that process incoming dump files and change events."""
