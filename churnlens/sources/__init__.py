"""Declared schemas, table readers, ingestion and result writers."""
