"""Readers, declared schemas, ingest, staged tables and views."""
