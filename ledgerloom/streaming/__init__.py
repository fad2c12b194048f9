"""Structured Streaming forms of the inbox jobs."""
