"""Structured Streaming jobs: the feed and the audit events as they arrive."""
