"""Load raw JSON lines into typed staging tables and audit the source data."""
