"""Structured Streaming versions of the feed curations."""
