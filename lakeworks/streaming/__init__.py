"""Structured Streaming readers, JSON validation and exactly-once sinks."""
