"""Structured Streaming variants of the warehouse jobs."""
