"""Structured Streaming jobs that maintain tables while their inputs arrive."""
