"""Structured Streaming jobs for the load modes and their monitoring."""
