"""Continuous loading and counting with Structured Streaming."""
