"""Structured Streaming jobs over usage files as they land."""
