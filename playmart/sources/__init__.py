"""Readers for Parquet tables, raw text files and archived raw files."""
