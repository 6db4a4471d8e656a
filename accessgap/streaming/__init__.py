"""Structured Streaming jobs that keep totals and landed pages up to date."""
