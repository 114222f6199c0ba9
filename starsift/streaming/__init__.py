"""Structured Streaming jobs that keep stored results current as reviews arrive and change."""
