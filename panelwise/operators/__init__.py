"""Reusable DataFrame operators over panels (each takes and returns a DataFrame)."""
