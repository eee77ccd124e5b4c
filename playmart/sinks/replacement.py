"""Atomic file replacement for Parquet directories: after an interruption, reads see either the old or the new data.

New files are staged in a hidden ``_replacements/ID/files`` directory. Writing a manifest of the old files next to it
commits the replacement. From then on, ``Folder`` reads the new files, whether staged or already moved, and skips the
old ones. The remaining cleanup is idempotent.

Playmart only deletes files written by the current run. Old files from other runs stay excluded by the manifest, and
``recover_replacements`` returns them for the caller to delete. Until then, readers other than ``Folder`` also see them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, replace, url_decode

from playmart import filesystem
from playmart.filesystem import folder_registry
from playmart.workspace import new_folder_path


def source_file() -> Column:
    """Return the qualified path of each row's source file, decoding Spark's URI while preserving literal plus signs."""
    return url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))


@dataclass
class Replacement:
    """A file replacement transaction. ``old_files`` is empty until it is committed."""

    spark: SparkSession
    folder: str
    old_files: Sequence[str] = ()

    @classmethod
    def begin(cls, spark: SparkSession, table_path: str) -> "Replacement":
        return cls(
            spark, new_folder_path(spark, "replacement", f"{table_path}/_replacements")
        )

    @classmethod
    def begun(cls, spark: SparkSession, table_path: str) -> list["Replacement"]:
        """List the table's replacements that have not been cleaned up, whether committed or not."""
        replacement_dirs = filesystem.matching_paths(
            spark, f"{table_path}/_replacements/*"
        )
        manifests = [
            filesystem.read_marker(spark, f"{path}/old_files")
            for path in replacement_dirs
        ]
        return [
            cls(spark, path, manifest.split("\n") if manifest else ())
            for path, manifest in zip(replacement_dirs, manifests)
        ]

    @classmethod
    def committed(cls, spark: SparkSession, table_path: str) -> list["Replacement"]:
        return [
            replacement
            for replacement in cls.begun(spark, table_path)
            if replacement.old_files
        ]

    @property
    def new_files(self) -> str:
        """The staging directory for new files, which must follow the table's partition layout."""
        return f"{self.folder}/files"

    def commit(self, old_files: Sequence[str]) -> None:
        filesystem.write_note(
            self.spark, f"{self.folder}/old_files", "\n".join(old_files)
        )
        self.old_files = old_files


def recover_replacements(spark: SparkSession, table_path: str) -> list[str]:
    """Move the staged files of committed replacements into place, and delete replaced files and uncommitted attempts.

    Returns obsolete paths written by other runs. Delete them in the order returned: a replacement's directory must
    be deleted after its old files. Do not call this while a replacement is in progress on the table.
    """
    obsolete_paths = []
    for replacement in Replacement.begun(spark, table_path):
        if replacement.old_files:
            filesystem.move_contents(spark, replacement.new_files, table_path)
        unowned_files = [
            file
            for file in replacement.old_files
            if not folder_registry.remove(spark, file)
        ]
        remaining_files = [
            file for file in unowned_files if filesystem.exists(spark, file)
        ]
        if remaining_files or not folder_registry.remove(spark, replacement.folder):
            obsolete_paths += [*remaining_files, replacement.folder]
    return obsolete_paths
