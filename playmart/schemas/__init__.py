"""Table definitions for the inputs and for the warehouse, lake and hourly star schemas."""

from playmart.schemas.table import Table

__all__ = ["Table"]
