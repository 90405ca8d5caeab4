"""Structured Streaming jobs that process the listing update log."""
