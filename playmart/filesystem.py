"""File and path utilities backed by the same Hadoop FileSystem that Spark reads from."""

from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyarrow import ArrowException
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import SparkSession

# NUL is a safe delimiter because it cannot appear in a path.
_PATH_DELIMITER = "\x00"


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


@lru_cache
def for_tasks(uri: str) -> tuple[FileSystem, str]:
    """Resolve a qualified URI to a pyarrow file system and path for use in Python tasks."""
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def is_pyarrow_accessible(uri: str) -> bool:
    """Return whether pyarrow finds a folder at a qualified URI. Some stores are only accessible through Hadoop."""
    try:
        fs, path = for_tasks(uri)
        return fs.get_file_info(path).type == FileType.Directory
    except (ArrowException, OSError):
        return False


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a path or glob."""
    fs, hadoop_path = _locate(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the qualified paths that match a glob, fetching them all from the JVM in a single Py4J call."""
    fs, hadoop_path = _locate(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    paths = spark._jvm.scala.Predef.genericWrapArray(
        spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    return paths.mkString(_PATH_DELIMITER).split(_PATH_DELIMITER)


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basename of each path that matches a glob."""
    return [path.rpartition("/")[2] for path in matching_paths(spark, pattern)]


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. ``target`` must not already exist."""
    fs, source_path = _locate(spark, source)
    if not fs.rename(source_path, _locate(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


def move_contents(spark: SparkSession, source: str, target: str) -> None:
    """Merge the data files and subfolders that Spark wrote to ``source`` into ``target`` by renaming them."""
    fs, source_root = _locate(spark, source)
    path_cls = spark._jvm.org.apache.hadoop.fs.Path

    def merge_folder(source_dir, target_dir) -> None:
        fs.mkdirs(target_dir)
        for status in fs.globStatus(path_cls(source_dir, "[^_.]*")) or ():
            source_path = status.getPath()
            target_path = path_cls(target_dir, source_path.getName())
            if fs.exists(target_path):
                merge_folder(source_path, target_path)
            elif not fs.rename(source_path, target_path):
                raise OSError(f"Could not move {source_path} to {target_path}.")

    merge_folder(source_root, path_cls(target))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = _locate(spark, path)
    output_stream = fs.create(hadoop_path, True)
    try:
        output_stream.write(content)
    finally:
        output_stream.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file. A trailing blank line signals a complete write, so ``text`` must not contain one."""
    write_bytes(spark, path, f"{text}\n\n".encode())


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the text written by ``write_note``, or None if the file is missing or the write was interrupted."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    input_stream = fs.open(hadoop_path)
    try:
        content = bytes(input_stream.readAllBytes())
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "ChecksumException":
            raise
        return None
    finally:
        input_stream.close()
    return content[:-2].decode() if content.endswith(b"\n\n") else None


class FolderRegistry:
    """Track the folders created by this run and restrict deletion to those folders and their contents."""

    def __init__(self):
        self._folders: set[str] = set()

    def claim(self, path: str) -> str:
        """Register and return ``path``, whose basename must be newly generated and unique."""
        self._folders.add(path.rpartition("/")[2])
        return path

    def remove(self, spark: SparkSession, path: str) -> bool:
        """Delete a registered folder or a path inside one. For any other path, do nothing and return False."""
        fs, hadoop_path = _locate(spark, path)
        if self._folders.isdisjoint(hadoop_path.toString().split("/")):
            return False
        fs.delete(hadoop_path, True)
        return True


folder_registry = FolderRegistry()
