"""Lightweight models trained with Spark on the listening log and the song catalogue."""
