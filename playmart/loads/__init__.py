"""Incremental loads for stored dimension and fact tables. Every load is idempotent."""
