"""Structured Streaming jobs that keep tables and exports current as measurements arrive."""
