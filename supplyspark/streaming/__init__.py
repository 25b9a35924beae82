"""Continuous versions of the receipt jobs, on Structured Streaming."""
