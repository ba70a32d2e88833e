"""Structured Streaming jobs over the service status change feed."""
