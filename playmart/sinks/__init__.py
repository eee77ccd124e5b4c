"""Table sinks: database tables, plain Parquet directories and versioned directories with atomic commits."""

from playmart.sinks.database import Database
from playmart.sinks.folder import Folder
from playmart.sinks.stored import LoadMode, StoredTable
from playmart.sinks.versioned import MergingFolder, SettlingFolder, VersionedFolder

__all__ = [
    "Database",
    "Folder",
    "LoadMode",
    "MergingFolder",
    "SettlingFolder",
    "StoredTable",
    "VersionedFolder",
]
