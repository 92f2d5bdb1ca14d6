"""Structured Streaming jobs that incrementally update alerts, status tables, Silver and Gold."""
