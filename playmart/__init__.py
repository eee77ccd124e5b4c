"""Playmart: a star schema of song plays, built, validated and analysed with PySpark."""

__version__ = "0.1.0"
