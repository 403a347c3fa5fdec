"""Structured Streaming jobs that score and monitor a message stream."""
