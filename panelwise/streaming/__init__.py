"""Streaming jobs that keep results current as reports arrive."""
