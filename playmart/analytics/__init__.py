"""Analytical queries for the star schema, covering songs, listeners, sessions and artists."""
