"""Structured Streaming versions of the loads and quality checks, replacing hourly reloads.

State is kept in Parquet tables alongside the results, not in Spark's state store. Plays can arrive weeks late and
must still be deduplicated or counted, and lateness is defined by delivery date. A watermark would silently drop
rows, and which rows it dropped would depend on the batch size.
"""
