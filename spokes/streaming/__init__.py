"""Structured Streaming jobs that keep tables current as extracts arrive."""
